"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams, by vertical partitioning.

All n-grams have one global order: by the number of different sets that hold
them, rarest first. The order is cut into fragments. The rarest ones propose
pairs; every fragment counts a pair's common n-grams on its own, and the sum
over the fragments is the size of the intersection.

What keeps the work near the size of the input:

* Equal sets are one class from the start; copies are never paired.
* An n-gram that only one class holds can't be shared. A class where such
  n-grams take more than its share of allowed differences has no partner. A
  quarter of all n-grams, chosen by hash, shows this for nearly all documents,
  so most texts leave after one count.
* Each class is first compared with one central member of its neighbourhood.
  Only classes that this leaves in different components are compared further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.batches import list_column, slices, sums
from tapline.llm.components import connected_components
from tapline.llm.storage import stored
from tapline.llm.words import mixed, ngrams, words

SAMPLED = 1 << 62  # n-grams below this hash are counted first: a quarter of all


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct n-grams in order of hash, where rows begin, and a key for each row's set."""
    grams, rows = ngrams(words(texts, fold_case=True), n)
    for first, last in zip(rows[:-1], rows[1:]):
        grams[first:last].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    new[rows[:-1][np.diff(rows) > 0]] = True
    sizes = sums(new, rows)
    grams = grams[new]
    rows = np.concatenate([[0], np.cumsum(sizes)])
    return grams, rows, mixed(sums(mixed(grams ^ np.uint64(n)), rows) + sizes.astype(np.uint64)).view(np.int64)


def _sampled_sets(n: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, rows, keys = _sets(batch.column(1), n)
            low = grams < np.uint64(SAMPLED)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(rows)), pa.array(keys),
                 list_column(grams[low].view(np.int64), np.concatenate([[0], np.cumsum(sums(low, rows))]))],
                ["id", "n_shingles", "class", "sample"])
    return work


def _whole_sets(n: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, rows, keys = _sets(batch.column(1), n)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.diff(rows)),
                                              list_column(grams.view(np.int64), rows)], ["class", "n", "grams"])
    return work


def _can_link(percent: int, common: str, n_a: str, n_b: str) -> str:
    """Whether an intersection of ``common`` n-grams reaches the similarity: common / (n_a + n_b - common)."""
    return f"{100 + percent} * {common} >= {percent} * ({n_a} + {n_b})"


def _members(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Classes that may have a partner, with their shared n-grams in the global order.

    ``class, n`` (set size), ``shared`` (how many n-grams other classes hold too) and ``grams``, an array of
    ``(df, gram)`` from the rarest on.
    """
    known = sets.where("n_shingles > 0 AND id IS NOT NULL")
    private = (known.select("class", F.explode("sample").alias("gram")).groupBy("gram")
               .agg(F.min("class").alias("class"), F.max("class").alias("other")).where("class = other")
               .groupBy("class").agg(F.count("*").alias("private")))
    able = stored(known.groupBy("class").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
                  .join(private, "class", "left")
                  .where(f"100 * (n - coalesce(private, 0)) >= {percent} * n").select("id"), "shingle-holders")
    whole = stored(docs.join(able, "id", "left_semi")
                   .mapInArrow(_whole_sets(n), "class long, n long, grams array<long>"), "shingle-sets", plain=True)
    grams = whole.select("class", "n", F.explode("grams").alias("gram"))
    df = (grams.groupBy("gram").agg(F.count("*").alias("df"), F.min("class").alias("lo"), F.max("class").alias("hi"))
          .where("lo < hi").select("gram", "df"))
    return (grams.join(df, "gram").groupBy("class", "n")
            .agg(F.sort_array(F.collect_set(F.struct("df", "gram"))).alias("grams"))
            .withColumn("shared", F.size("grams")).where(f"100 * shared >= {percent} * n"))


def _common(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """How many n-grams each pair ``(a, b)`` has in common, counted fragment by fragment and summed."""
    of_a = fragments.select(F.col("class").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("in_a"))
    of_b = fragments.select(F.col("class").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("in_b"))
    return (pairs.join(of_a, "a").join(of_b, ["b", "fragment"])
            .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("in_a", "in_b")).alias("common"))
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common")))


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Enough links between classes that their components are those of all links."""
    fragments = stored(members.select("class", "n", F.explode("grams").alias("g"))
                       .groupBy("class", "n", F.floor(F.log2("g.df")).alias("fragment"))
                       .agg(F.collect_list("g.gram").alias("grams")), "shingle-fragments", plain=True)
    # of n n-grams, n - ceil(n * similarity) + 1 from the rare end must meet a partner's; those held alone come first
    rare = stored(members.select("class", "n", "shared", F.posexplode(F.expr(
        f"slice(grams, 1, cast(shared - ceil({percent} * n / 100) + 1 as int)).gram")).alias("place", "gram"))
        .withColumn("onward", F.col("shared") - F.col("place")), "rare-shingles", plain=True)
    centre = rare.groupBy("gram").agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("private"), "class", "n",
                                                     "shared")).alias("c"))
    near = (rare.join(centre, "gram").where("class <> c.class")
            .where(_can_link(percent, "least(shared, c.shared)", "n", "c.n"))
            .groupBy("class").agg(F.min("c").alias("c")).select(F.col("c.class").alias("a"), F.col("class").alias("b")))
    compared = stored(_common(near, fragments), "compared-with-centres")
    linked = _can_link(percent, "common", "n_a", "n_b")
    first = compared.where(linked).select("a", "b")
    roots = connected_components(first).select(F.col("node").alias("class"), "root")
    centres = compared.select(F.col("b").alias("class"), F.col("a").alias("centre"), F.col("common").alias("central"))
    placed = (rare.join(roots, "class", "left").join(centres, "class", "left")
              .withColumn("root", F.coalesce("root", "class")).withColumn("central", F.coalesce("central", F.lit(0))))
    open_grams = placed.groupBy("gram").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    left = placed.join(open_grams.select("gram"), "gram", "left_semi")
    columns = ("class", "n", "shared", "root", "centre", "central", "onward")
    # a pair is found from its smaller set, which must share enough for a partner of its own size at least. Sets that
    # agree in a common passage alone, and too little for a link, are thus never paired
    a = (left.where(_can_link(percent, "onward", "n", "n"))
         .select("gram", *[F.col(c).alias(f"{c}_a") for c in columns]))
    b = left.select("gram", *[F.col(c).alias(f"{c}_b") for c in columns])
    # with one centre, what two classes have in common lies within what each has of it, or is shared outside of it
    most = ("if(centre_a <=> centre_b, least(central_a, central_b) + least(shared_a - central_a, shared_b - central_b), "
            "least(shared_a, shared_b))")
    # at their first common n-gram, what is left of either from there on must suffice too
    rest = (a.join(b, "gram").where("(n_a < n_b OR n_a = n_b AND class_a < class_b) AND root_a <> root_b")
            .where(_can_link(percent, f"least({most}, onward_a, onward_b)", "n_a", "n_b"))
            .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct())
    return first.unionByName(_common(rest, fragments).where(linked).select("a", "b"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs of other than ASCII white space, with A-Z lower-cased. Two documents link when their sets of
    distinct ``n``-word shingles have a Jaccard similarity of ``percent`` / 100 or more. A text of fewer than ``n``
    words is one shingle. Null and wordless texts have none and link with nothing; neither does a row without an
    id. Repeated rows stay and get equal results. Shingles are compared by 64-bit hash.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sets = stored(docs.mapInArrow(_sampled_sets(n), f"id {id_type}, n_shingles long, class long, sample array<long>"),
                  "shingle-samples")
    members = stored(_members(docs, sets, n, percent), "shingle-members")
    roots = connected_components(_links(members, percent)).select(F.col("node").alias("class"), "root")
    least = sets.where("n_shingles > 0").groupBy("class").agg(F.min("id").alias("least"))
    rooted = stored(least.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class")), "shingle-roots")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (sets.select("id", "n_shingles", "class").join(groups.select("class", "component_id"), "class", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNull() | (F.col("n_shingles") == 0), F.col("id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 % or more, through chains of such links."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
