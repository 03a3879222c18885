"""Feature history kept current from run to run, without rebuilding it.

A store is a folder with three tables, each with a part per run:

* ``daily``: what a run's arrivals add to each (user, item, day)
* ``spans``: for each key that the run touched, its features and the anchor days for which they hold
* ``runs``: written last, so a run counts only when it is complete

An event of day d is in the history of the anchor days d + 8 to d + 21. The features of a key therefore depend on its
own events alone: a new day changes no stored row, and late rows revise only the keys they belong to. The first and last
anchor day cut the spans when they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.columns import timestamp_literal
from tapline.operators.grouping import keyed_groups
from tapline.operators.windows import HISTORY_DAYS, RECENT_DAYS
from tapline.schemas import AMOUNT, ITEM, TIME, USER
from tapline.sources.sinks import folder_exists

KEY = [USER, ITEM]
SUMS = ["prints", "taps", "pays", "amount", "moved"]
DAILY_SCHEMA = (f"{USER} string, {ITEM} string, day int, prints long, taps long, pays long, amount double, moved double, "
                "run int")
SPANS_SCHEMA = (f"{USER} string, {ITEM} string, first int, last int, print_count_3w long, tap_count_3w long, "
                "pay_count_3w long, total_amount_3w double, run int")
RUNS_SCHEMA = "upto timestamp_ntz, first_print int, last_print int, since int, run int"
ROUNDING = 1e-12  # of all amounts moved; a smaller difference is one of rounding


def daily_changes(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows, amount and moved amount (signs left out) per non-null (user, item) and event day."""
    parts = []
    for name, log in logs.items():
        amount = F.col(AMOUNT).cast("double") if AMOUNT in log.columns else F.lit(None).cast("double")
        parts.append(log.where(F.col(TIME).isNotNull() & F.col(USER).isNotNull()).select(
            *KEY, F.unix_date(F.to_date(TIME)).alias("day"), F.lit(name).alias("source"), amount.alias("paid")))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return keyed_groups(events, [*KEY, "day"], *[F.count_if(F.col("source") == n).alias(n) for n in ("prints", "taps", "pays")],
                        F.sum("paid").alias("amount"), F.sum(F.abs("paid")).alias("moved"))


def history_spans(daily: DataFrame, recent_days: int = RECENT_DAYS, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Each key's longest runs of anchor days with events in their history window and unchanged features.

    The features can change only where an event day enters or leaves the window, so only these days are looked at.
    ``daily`` may hold several rows for a key's day, which add up.
    """
    of_key = Window.partitionBy(*KEY)
    ahead = F.explode(F.array(F.lit(0), F.lit(recent_days + 1), F.lit(history_days + 1)))
    # dealt out by key once, before the points are made; nothing below shuffles again
    placed = daily.repartition(*KEY).withColumn("ahead", ahead).withColumn("at", F.col("day") + F.col("ahead"))
    both = placed.groupBy(*KEY, "at").agg(F.max(F.col("ahead") > 0).alias("point"),
                                          *[F.sum(F.when(F.col("ahead") == 0, F.col(c))).alias(c) for c in SUMS])
    window = of_key.orderBy("at").rangeBetween(-history_days, -recent_days - 1)
    summed = both.select(*KEY, "at", "point", *[F.sum(c).over(window).alias(c) for c in SUMS]).where("point")
    in_order = of_key.orderBy("at")
    held = summed.withColumn("last", F.lead("at").over(in_order) - 1).where("prints + taps + pays > 0")

    def same(c: str) -> Column:
        return F.col(c).eqNullSafe(F.lag(c).over(in_order))

    amount, before = F.coalesce("amount", F.lit(0.0)), F.coalesce(F.lag("amount").over(in_order), F.lit(0.0))
    moved = F.greatest(F.coalesce("moved", F.lit(0.0)), F.coalesce(F.lag("moved").over(in_order), F.lit(0.0)))
    goes_on = ((F.lag("last").over(in_order) == F.col("at") - 1) & same("prints") & same("taps") & same("pays")
               & ((amount == before) | (F.abs(amount - before) <= moved * ROUNDING)))
    span = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_order)
    return (held.withColumn("goes_on", goes_on).withColumn("span", span).groupBy(*KEY, "span")
            .agg(F.min("at").alias("first"), F.max("last").alias("last"), F.first("prints").alias("print_count_3w"),
                 F.first("taps").alias("tap_count_3w"), F.first("pays").alias("pay_count_3w"),
                 F.coalesce(F.min("amount"), F.lit(0.0)).alias("total_amount_3w")).drop("span"))


class HistoryStore:
    """The stored history under ``path``. Only one process at a time may take in rows."""

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 30):
        self.spark, self.path, self.merge_every = spark, path.rstrip("/"), merge_every

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, df: DataFrame, name: str, run: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/run={run}")

    def last_run(self):
        """The last complete run: its number, the arrivals it took in, and the first run that still counts."""
        return self._table("runs", RUNS_SCHEMA).orderBy(F.desc("run")).first()

    def take_in(self, logs: dict[str, DataFrame], upto: dt.datetime, arrival: str = "received_at") -> bool:
        """Take in the canonical rows that arrived before ``upto`` and after the last run.

        Returns False, and changes nothing, if an earlier run already did. A run that broke off is done again in
        full. Rows without an arrival time come in with the first run.
        """
        last = self.last_run()
        if last and last.upto >= upto:
            return False
        run = last.run + 1 if last else 0
        new = F.col(arrival) < timestamp_literal(upto)
        new = new & (F.col(arrival) >= timestamp_literal(last.upto)) if last else new | F.col(arrival).isNull()
        arrived = {name: log.where(new) for name, log in logs.items()}
        since = last.since if last else 0
        stored = self._daily(last)
        if run - since >= self.merge_every:
            # everything still counted goes into this run, so that later ones read one part
            everything = daily_changes(arrived).unionByName(stored).groupBy(*KEY, "day").agg(*[F.sum(c).alias(c) for c in SUMS])
            self._write(everything, "daily", run)
            since = run
        else:
            self._write(daily_changes(arrived), "daily", run)
        changes = self.spark.read.schema(DAILY_SCHEMA).parquet(f"{self.path}/daily").where(F.col("run") == run).drop("run")
        if since < run:
            touched = changes.select(*KEY).distinct()
            changes = changes.unionByName(stored.join(touched, KEY, "left_semi"))
        self._write(history_spans(changes), "spans", run)
        days = F.unix_date(F.to_date(TIME))
        seen = arrived["prints"].agg(F.min(days).alias("first_print"), F.max(days).alias("last_print")).first()

        def known(pick, name: str):
            return pick([v for v in (seen[name], last[name] if last else None) if v is not None], default=None)

        row = [(upto, known(min, "first_print"), known(max, "last_print"), since)]
        self._write(self.spark.createDataFrame(row, RUNS_SCHEMA.removesuffix(", run int")), "runs", run)
        return True

    def _daily(self, last) -> DataFrame:
        daily = self._table("daily", DAILY_SCHEMA)
        counted = (F.col("run") >= last.since) & (F.col("run") <= last.run) if last else F.lit(False)
        return daily.where(counted).drop("run")

    def history(self) -> DataFrame:
        """Every key's features with the anchor days for which they hold, ``valid_from`` to ``valid_to``.

        Anchor days run from the first print day plus ``HISTORY_DAYS`` to the last print day.
        """
        last = self.last_run()
        spans = self._table("spans", SPANS_SCHEMA)
        if last is None or last.first_print is None:
            first, final, counted = 0, -1, F.lit(False)
        else:
            first, final = last.first_print + HISTORY_DAYS, last.last_print
            counted = (F.col("run") >= last.since) & (F.col("run") <= last.run)
        newest = F.max("run").over(Window.partitionBy(*KEY))
        begin, end = F.greatest("first", F.lit(first)), F.least("last", F.lit(final))
        return (spans.where(counted).withColumn("newest", newest).where("run = newest").where(begin <= end)
                .select(*KEY, F.date_from_unix_date(begin).cast("timestamp_ntz").alias("valid_from"),
                        F.date_from_unix_date(end).cast("timestamp_ntz").alias("valid_to"), "print_count_3w",
                        "tap_count_3w", "pay_count_3w", "total_amount_3w"))

    def features_at(self, anchor: dt.date) -> DataFrame:
        """The features of every key with history at one anchor day."""
        day = timestamp_literal(dt.datetime(anchor.year, anchor.month, anchor.day))
        return self.history().where((F.col("valid_from") <= day) & (F.col("valid_to") >= day)).drop("valid_from", "valid_to")
