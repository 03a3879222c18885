import datetime
import decimal
import math
import os
import tempfile
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

from tapline.sources.sinks import shared_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("tapline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tapline-ckpt-"))
    yield session


@pytest.fixture
def new_folder(spark):
    """A folder of this test alone under the shared one, which may outlive the session."""
    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("prints", "taps", "pays", "landing_lines", "feature_exports"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of_arrow(table, columns):
    cols = [table.column(c).to_pylist() for c in columns]
    return [tuple(_norm(x) for x in rec) for rec in zip(*cols)]


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _close(a, b):
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return False


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, expected, columns=None):
    columns = columns or spark_df.columns
    got = sorted(spark_rows(spark_df.select(*columns)), key=_key)
    want = sorted(rows_of_arrow(expected, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
