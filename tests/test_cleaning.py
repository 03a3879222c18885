from pyspark.sql import functions as F

from tapline.operators.cleaning import CLEAN_COLUMNS, WHITE_SPACE, checked_events, clean_events, quarantined_events


def events(spark, keys):
    rows = spark.createDataFrame([("pays", user, item) for user, item in keys], "source string, user_id string, value_prop_id string")
    day = F.lit("2024-01-30").cast("timestamp_ntz")
    return rows.select("*", day.alias("timestamp"), day.alias("received_at"), F.lit(None).cast("double").alias("amount"))


def test_variants_of_an_offer_become_one(spark):
    variants = ["caf\u00e9 x", " CAFE\u0301 X\u3000", "\tcafe\u0301 x", WHITE_SPACE + "Caf\u00e9 X" + WHITE_SPACE]
    found = clean_events(checked_events(events(spark, [(" U1\n", v) for v in variants]))).collect()
    assert [(r.user_id, r.value_prop_id, r.copies, r.corrected) for r in found] == [("U1", "caf\u00e9 x", 4, 4)]


def test_unusable_rows_keep_their_values_and_a_reason(spark):
    checked = checked_events(events(spark, [("\u2003", "a"), (None, ""), ("u", "b")]))
    found = {(r.user_id, r.value_prop_id, r.reason) for r in quarantined_events(checked).collect()}
    assert found == {("\u2003", "a", "no user_id"), (None, "", "no user_id, no value_prop_id")}
    assert clean_events(checked).count() == 1


def test_cleaning_twice_changes_nothing(spark):
    items = [chr(c) + "x" + chr(c) for c in range(0x20, 0x3000) if not 0xD800 <= c < 0xE000]
    once = clean_events(checked_events(events(spark, [("u", i) for i in items]))).select(*CLEAN_COLUMNS)
    twice = clean_events(checked_events(once)).select(*CLEAN_COLUMNS)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
