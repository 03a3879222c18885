"""Inputs at the edges: odd CSV fields and headers, text after a JSON value, exact read-back, time zones, reports.

All rows here are made up for the tests; some are broken on purpose.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tapline.functions.columns import item_from_payload, wall_clock_micros
from tapline.operators.report import report_lines
from tapline.sources import sinks


def test_csv_round_trip_keeps_every_text(spark):
    texts = ["", None, "a\nb", "a\rb", "a\r\nb", 'say "hi"', "a,b", "  wide  ", "\\", '\\"', "N/A", "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, offer string")
    path = tempfile.mkdtemp(prefix="csv-round-trip-") + "/out"
    sinks.write_csv(df, path)
    back = {r.id: r.offer for r in sinks.read_csv(spark, path, df.schema).collect()}
    assert back == dict(enumerate(texts))


@pytest.mark.parametrize("text, item", [
    ('{"value_prop":"a"}', "a"), (' {"value_prop":"a", "n":{"b":1}} ', "a"), ('{"value_prop":"a}{"}', "a}{"),
    ('{"value_prop":"a"} x}', None), ('{"value_prop":"a"}}', None), ('{"value_prop":"a"},{"b":1}', None),
    ('{"value_prop":"a"},"b":{"c":1}', None), ('{"value_prop":"a"', None), ("", None), (None, None)])
def test_payload_is_one_json_value(spark, text, item):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(item_from_payload("p")).first()[0] == item


def test_wall_clock_ignores_time_zone(spark):
    times = [dt.datetime(2025, 3, 30, 0, 30, 1, 5), dt.datetime(1969, 12, 31, 23, 59, 59), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Beirut"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [r[0] for r in df.select(wall_clock_micros(F.col("t"))).collect()]
            assert got == [None if t is None else (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_default_outputs_differ_by_data_folder(spark):
    assert sinks.output_path(spark, "/a", "x") != sinks.output_path(spark, "/b", "x")
    assert sinks.output_path(spark, "/a/", "x") == sinks.output_path(spark, "/a", "x")


def test_report_number_formats(spark):
    summary = spark.createDataFrame(
        [("amount", "double", 1234, 12.345, None, 1234.5, 0.126, None, None), ("user", "string", 0, 0.0, 5678, None, None, None, None)],
        "column_name string, data_type string, null_count long, null_percent double, distinct_count long, mean double, "
        "std double, min_ts timestamp_ntz, max_ts timestamp_ntz")
    clicks = spark.createDataFrame([(0.12345, 1000, 8100)], "click_rate double, clicks long, impressions long")
    rows = spark.createDataFrame([(1234567,)], "row_count long")
    lines = [r.line for r in report_lines(summary, clicks, None, rows, 2).orderBy("line_no").collect()]
    assert "- rows: 1,234,567" in lines and "- share clicked: 12.35 %" in lines
    assert "| amount | double | 1,234 | 12.3 % | 1,234.50 ± 0.13 |" in lines
    assert "| user | string | 0 | 0.0 % | 5,678 different |" in lines
