"""Readers, sinks and landing parsing on small files built by the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tapline.functions.columns import payload_shape
from tapline.sources import logs, sinks
from tapline.schemas import FEATURE_SCHEMA
from tapline.plans.features import feature_table as feature_job
from tests.conftest import sf_dir, spark_rows

D = dt.datetime


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# payloads made up for the test, truncated and mistyped ones included on purpose
PAYLOADS = [
    ('{"position": 1, "value_prop": "a"}', "item", "a"),
    ('{"value_prop": " Loan_Offer ", "card": "x"}', "item", " Loan_Offer "),
    ('{"value_prop": null}', "null_value", None),
    ('{"value_prop": 3}', "not_string", None),
    ('{"position": 2}', "no_key", None),
    ('"a"', "not_object", None),
    ('[1, 2]', "not_object", None),
    ('7', "not_object", None),
    ('{"value_prop": "a"', "unparsable", None),
    ("", "unparsable", None),
    (None, "null_payload", None),
]


def test_payload_item_and_shape(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "event_data string")
    raw = df.withColumn("day", F.lit(dt.date(2025, 2, 3))).withColumn("user_id", F.lit("1"))
    out = logs.canonical(raw.withColumn("_i", F.monotonically_increasing_id())).orderBy("_i")
    items = [r.value_prop_id for r in out.collect()]
    shapes = [r.s for r in df.select(payload_shape("event_data").alias("s")).collect()]
    assert items == [i for _, _, i in PAYLOADS]
    assert shapes == [s for _, s, _ in PAYLOADS]


def test_json_lines_reader_declared_and_inferred(spark):
    # lines made up for the test, one per payload layout
    root = tempfile.mkdtemp()
    write(f"{root}/prints/a.jsonl",
          '{"day": "2024-01-30", "event_data": {"value_prop": "a"}, "user_id": "u1"}\n'
          '{"day": "2024-01-29", "event_data": "a", "user_id": "u2"}\n'
          '{"day": "2024-01-28", "user_id": "u3"}\n'
          '{"day": "2024-01-27", "event_data": {"position": 1}, "user_id": "u4", "extra": 1}\n')
    declared = logs.canonical(logs.read_event_json(spark, f"{root}/prints"))
    got = sorted(spark_rows(declared.select("user_id", "value_prop_id", "timestamp")))
    assert got == [("u1", "a", D(2024, 1, 30)), ("u2", None, D(2024, 1, 29)), ("u3", None, D(2024, 1, 28)),
                   ("u4", None, D(2024, 1, 27))]
    inferred = logs.canonical(logs.read_event_json(spark, f"{root}/prints", schema=None))
    assert inferred.count() == 4 and "value_prop_id" in inferred.columns


def test_csv_reader_binds_by_header(spark):
    root = tempfile.mkdtemp()
    write(f"{root}/pays/a.csv", "pay_date,total,user_id,value_prop\n2024-01-09,10.50,u1,a\n")
    write(f"{root}/pays2/b.csv", "user_id,value_prop,pay_date,total\nu2,b,2024-01-10,4.5\n")
    rows = []
    for folder in ("pays", "pays2"):
        rows += spark_rows(logs.canonical(logs.read_pays_csv(spark, f"{root}/{folder}"))
                           .select("user_id", "value_prop_id", "timestamp", "amount"))
    assert sorted(rows) == [("u1", "a", D(2024, 1, 9), 10.5), ("u2", "b", D(2024, 1, 10), 4.5)]
    declared = logs.read_pays_csv(spark, f"{root}/pays", declared=True)
    assert declared.count() == 1
    with pytest.raises(Exception):
        logs.read_pays_csv(spark, f"{root}/pays2", declared=True).collect()


def test_csv_files_of_one_folder_bind_by_their_own_headers(spark):
    root = tempfile.mkdtemp()
    write(f"{root}/a b.csv", 'pay_date,total,user_id,value_prop\n2024-01-09,10.50,"","x\ny, ""z"""\n')
    write(f"{root}/b.csv", "\ufeffuser_id,value_prop,pay_date,total\nu2, b ,2024-01-10,4.5\n,,,\n")
    write(f"{root}/c.csv", "value_prop,user_id,pay_date\r\nc,u3,2024-01-11\r\n")
    got = spark_rows(logs.canonical(logs.read_pays_csv(spark, root)).select("user_id", "value_prop_id", "timestamp", "amount"))
    assert sorted(got, key=str) == sorted([("", 'x\ny, "z"', D(2024, 1, 9), 10.5), ("u2", " b ", D(2024, 1, 10), 4.5),
                                           (None, None, None, None), ("u3", "c", D(2024, 1, 11), None)], key=str)


def test_item_key_preference(spark):
    df = spark.createDataFrame([("x", '{"value_prop": "y"}')], "value_prop string, event_data string")
    assert logs.item_key_column(df) == "value_prop"
    assert logs.resolve_item_key(df).collect()[0].value_prop_id == "x"
    with pytest.raises(KeyError):
        logs.item_key_column(spark.createDataFrame([(1,)], "user_id int"))


def test_csv_round_trip_and_single_file(spark):
    rows = [("u1", " a ", D(2024, 1, 30), 1, 2, 0, 1, float("nan")), (None, None, D(2024, 1, 29), None, -1, 0, 0, None),
            ("u1", " a ", D(2024, 1, 30), 1, 2, 0, 1, float("nan"))]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    out = tempfile.mkdtemp()
    sinks.write_csv(df, f"{out}/folder")
    sinks.write_csv(df, f"{out}/folder")
    back = spark_rows(sinks.read_csv(spark, f"{out}/folder"))
    assert sorted(map(str, back)) == sorted(map(str, spark_rows(df)))
    target = f"{out}/one.csv"
    sinks.export_csv_file(df, target)
    sinks.export_csv_file(df, target)
    assert os.path.isfile(target)
    assert open(target, encoding="utf-8").readline().strip() == ",".join(FEATURE_SCHEMA.names)
    assert not [n for n in os.listdir(out) if "staging" in n]
    assert sorted(map(str, spark_rows(sinks.read_csv(spark, target)))) == sorted(map(str, spark_rows(df)))


def test_feature_plan_shape(spark):
    plan = feature_job(spark, sf_dir())._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(day)" in plan or "PushedFilters: [IsNotNull(pay_date)" in plan


def test_text_dates_dont_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # midnight of this day doesn't exist there
    try:
        rows = spark.createDataFrame([("2018-11-04", "a", "u"), ("no date", "a", "u")], "day string, value_prop string, user_id string")
        found = [r[0] for r in logs.canonical(rows).selectExpr("cast(timestamp AS string)").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2018-11-04 00:00:00", None]


def test_one_csv_file_holds_more_rows_than_a_part_file(spark, new_folder, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    target = sinks.export_csv_file(spark.range(25), f"{new_folder}/all.csv")
    assert sinks.child_names(spark, new_folder) == ["all.csv"]
    assert sorted(r.id for r in sinks.read_csv(spark, target, spark.range(1).schema).collect()) == list(range(25))
