"""URL filter: path rules first, then trust and distrust carried over the links between hosts.

A page that a rule covers gets the rule's verdict. For all others its host decides. Two random surfers
walk the host graph, and each now and then restarts at a page drawn from the whole table:

* along the links: the share of visits to a host whose walk began at a page that a rule allows is the
  host's trust (personalised PageRank over plain PageRank, so it doesn't depend on the host's size);
* against the links: the share of visits whose walk began at a blocked page is its distrust. A host that
  links to blocked ones gets distrust, one that they link to doesn't.

A host is blocked when distrust reaches a threshold and exceeds trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)`` for every two hosts with links in ``pages(host, html)``.

    Counts the hyperlinks that name another host; relative ones stay on their own. A subdomain also links to
    the domain above it and back, once each, since one owner runs both.
    """
    named = F.expr(r"regexp_extract_all(html, '(?i)<a\\s[^>]*?href\\s*=\\s*[\"\']?\\s*((?:https?:)?//[^\"\'\\s>]+)', 1)")
    links = (pages.where("html LIKE '%//%'").select(F.col("host").alias("source"), F.explode(named).alias("url"))
             .select("source", url_host(F.concat(F.lit("x:"), F.regexp_replace("url", "^(?i)https?:", "")))
                     .alias("target")))
    hosts = pages.select("host").distinct()
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("domain")).where("domain <> ''")
    family = (above.select(F.col("host").alias("source"), F.col("domain").alias("target"))
              .unionByName(above.select(F.col("domain").alias("source"), F.col("host").alias("target"))))
    return (links.unionByName(family).where("source <> '' AND target <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def _walk(links: DataFrame, state: DataFrame, source: str, target: str, columns: list[str], damping: float) -> DataFrame:
    """One step of the surfers in ``columns`` from ``source`` to ``target``: ``(host, inflow of each)``."""
    out = links.groupBy(source).agg(F.sum("weight").alias("total"))
    return (links.join(out, source).join(state, F.col(source) == F.col("host"))
            .groupBy(F.col(target).alias("host"))
            .agg(*[(damping * F.sum(F.col(c) * F.col("weight") / F.col("total"))).alias(f"{c}_in") for c in columns]))


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.75, steps: int = 12) -> DataFrame:
    """``(host, trust, distrust)``, both from 0 to 1, for ``seeds(host, pages, allowed, blocked)``.

    After ``steps`` steps, what a longer walk could add is below ``damping ** steps``, 3 % by default. Every third
    step is written out, so that a lost executor costs at most three.
    """
    ends = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    start = stored(ends.join(seeds.where("host <> ''"), "host", "full").na.fill(0).select(
        "host", *[F.col(c).cast("double").alias(c) for c in ("pages", "allowed", "blocked")]), "host-seeds")
    state = start.select("host", "pages", "allowed", "blocked", F.col("pages").alias("all_forward"),
                         F.col("allowed").alias("trust"), F.col("pages").alias("all_backward"),
                         F.col("blocked").alias("distrust"))
    forward, backward = ["all_forward", "trust"], ["all_backward", "distrust"]
    restart = dict(zip(forward + backward, ("pages", "allowed", "pages", "blocked")))
    for step in range(1, steps + 1):
        state = (state.select("host", "pages", "allowed", "blocked")
                 .join(_walk(links, state, "source", "target", forward, damping), "host", "left")
                 .join(_walk(links, state, "target", "source", backward, damping), "host", "left")
                 .select("host", "pages", "allowed", "blocked",
                         *[((1 - damping) * F.col(own) + F.coalesce(F.col(f"{c}_in"), F.lit(0.0))).alias(c)
                           for c, own in restart.items()]))
        if step % 3 == 0:
            state = stored(state, "host-ranks")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return state.select("host", share("trust", "all_forward").alias("trust"),
                        share("distrust", "all_backward").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.4, id_column: str = "page_id",
               url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rule`` is the longest that fits, null if none does; then the verdict is the host's: block if its distrust
    is at least ``threshold`` and above its trust. A null url or one without ``://`` has an empty host and path
    and, like any host without evidence, is allowed. Null html has no links. Repeated rows are judged alike.
    """
    read = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"),
                        url_path(F.col(url_column)).alias("path"), F.col(html_column).alias("html"))
    judged = read.withColumn("match", _matching_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.groupBy("host").agg(F.count("*").alias("pages"),
                                       F.count(F.when(F.col("match.verdict") == "allow", 1)).alias("allowed"),
                                       F.count(F.when(F.col("match.verdict") == "block", 1)).alias("blocked"))
    scores = host_scores(seeds, stored(host_links(read), "host-links"))
    by_host = F.when((F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return (judged.drop("html").join(scores, "host", "left")
            .select(F.col("id").alias(id_column), "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce(F.col("match.verdict"), by_host).alias("verdict"), "trust", "distrust"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page with the verdict of its path rule or, without one, of its host's place in the link graph."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
