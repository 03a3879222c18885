"""Removal of users from every stored table at once."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tapline.operators.removal import WHITE_SPACE, without_mentions, without_users
from tapline.schemas import USER
from tapline.sources.logs import load_table
from tapline.sources.sinks import output_path

# The account that testers use.
TEST_ACCOUNT = "100000042"
USER_TABLES = ("prints", "taps", "pays", "feature_exports")
LINE_TABLES = ("landing_lines",)


def user_data_removal(spark: SparkSession, data_dir: str, users: Iterable[str] | DataFrame = (TEST_ACCOUNT,),
                      out: str | None = None) -> DataFrame:
    """Write all tables anew without the given users, and return how many rows went and stayed in each.

    ``users`` are ids or a table with a column ``user_id``. ``out`` is a new folder that gets the same layout as
    ``data_dir``; the tables read stay as they are, to be deleted by their owner once the new ones are in use.
    """
    if not isinstance(users, DataFrame):
        users = spark.createDataFrame([(u,) for u in users], f"{USER} string")
    out = out or output_path(spark, data_dir, f"without-users-{uuid.uuid4().hex}")
    counts = []
    for name in (*USER_TABLES, *LINE_TABLES):
        table = load_table(spark, data_dir, name)
        left = without_mentions(table, users) if name in LINE_TABLES else without_users(table, users)
        left.write.parquet(f"{out}/{name}.parquet")
        kept = load_table(spark, out, name).count()
        counts.append((name, table.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")


def _count_sql(name: str, belongs: str) -> str:
    return (f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {belongs}) AS rows_removed, "
            f"count(*) FILTER (WHERE NOT coalesce({belongs}, false)) AS rows_kept FROM {name}")


_SPACE = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)
USER_DATA_REMOVAL_SQL = "\nUNION ALL ".join(
    [_count_sql(name, f"trim(user_id, {_SPACE}) = '{TEST_ACCOUNT}'") for name in USER_TABLES]
    + [_count_sql(name, f"regexp_matches(line, '(^|[^0-9]){TEST_ACCOUNT}([^0-9]|$)')") for name in LINE_TABLES])
