"""The stored feature history against full rebuilds, with arrivals in any order. All events are made up for the tests."""

import datetime as dt
import random

import pytest

from tapline.operators.backfill import daily_backfill
from tapline.operators.incremental import DAILY_SCHEMA, HistoryStore, history_spans
from tests.conftest import spark_rows

EVENT = "user_id string, value_prop_id string, timestamp timestamp_ntz, received_at timestamp_ntz"
FIRST = dt.datetime(2025, 1, 1)
NAMES = ["print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w"]


def day(n, hour=0):
    return FIRST + dt.timedelta(days=n, hours=hour)


def events(seed, n):
    dice = random.Random(seed)
    rows = []
    for _ in range(n):
        happened = dice.randrange(40)
        rows.append((dice.choice(["u1", "u1", "u2", "u3", None]), dice.choice(["a", "b", None]),
                     day(happened) if dice.random() > 0.03 else None,
                     day(happened + dice.choice([0, 0, 0, 1, 5, 30]), dice.randrange(24)), dice.choice([0.1, 0.2, -0.3, 10.7, None])))
    return rows


def tables(spark):
    logs = {"prints": events(1, 200), "taps": events(2, 60), "pays": events(3, 60)}
    out = {n: spark.createDataFrame([r[:4] for r in rows], EVENT) for n, rows in logs.items() if n != "pays"}
    return out | {"pays": spark.createDataFrame(logs["pays"], EVENT + ", amount double")}


def spans(store):
    return sorted(spark_rows(store.history()), key=str)


@pytest.mark.parametrize("steps,merge_every", [([90], 30), ([3, 20, 20, 21, 45, 90], 30), (list(range(5, 91, 12)), 2)])
def test_any_steps_give_the_features_of_a_full_rebuild(spark, new_folder, steps, merge_every):
    logs = tables(spark)
    store = HistoryStore(spark, new_folder, merge_every)
    assert store.history().isEmpty()
    done = [store.take_in(logs, day(s)) for s in steps]
    assert done == [s not in steps[:i] for i, s in enumerate(steps)]
    held = spans(store)
    for a, b in zip(held, held[1:]):  # spans of a key don't touch with equal features
        assert a[:2] != b[:2] or a[3] < b[2] and (a[3] + dt.timedelta(days=1) < b[2] or a[4:] != b[4:])
    wanted = {}
    for row in daily_backfill(logs["prints"], logs["taps"], logs["pays"]).where("user_id IS NOT NULL AND value_prop_id IS NOT NULL").collect():
        wanted[row.anchor, row.user_id, row.value_prop_id] = [row[n] for n in NAMES]
    assert wanted
    for (anchor, user, item), features in wanted.items():
        found = [s[4:] for s in held if s[:2] == (user, item) and s[2] <= anchor <= s[3]]
        assert len(found) <= 1 and list(found[0] if found else (0, 0, 0, 0.0)) == pytest.approx(features)


def test_a_late_row_revises_only_its_key_and_a_repeated_run_nothing(spark, new_folder):
    rows = [("u1", "a", day(0), day(0)), ("u2", "a", day(1), day(1)), ("u1", "a", day(40), day(40)), ("u1", "b", day(3), day(41))]
    prints = spark.createDataFrame(rows, EVENT)
    none = {"taps": prints.limit(0), "pays": prints.limit(0)}
    store = HistoryStore(spark, new_folder)
    assert store.take_in({"prints": prints, **none}, day(41))
    before = spans(store)
    assert store.take_in({"prints": prints, **none}, day(42)) and not store.take_in({"prints": prints, **none}, day(42))
    assert [s for s in spans(store) if s[:2] != ("u1", "b")] == before
    revised = store._table("spans", "user_id string, value_prop_id string, run int").where("run = 1").distinct().collect()
    assert [tuple(r) for r in revised] == [("u1", "b", 1)]
    assert [tuple(r) for r in store.features_at(day(22)).orderBy("user_id", "value_prop_id").collect()] == [
        ("u1", "b", 1, 0, 0, 0.0), ("u2", "a", 1, 0, 0, 0.0)]


def test_spans_need_one_shuffle(spark):
    rows = [("u1", "a", 3, 1, 0, 0, None, None), ("u1", "a", 3, 1, 1, 0, None, None), ("u1", "a", 9, 1, 0, 0, None, None)]
    daily = spark.createDataFrame(rows, DAILY_SCHEMA.removesuffix(", run int"))
    found = history_spans(daily)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in found.orderBy("first").collect()] == [
        ("u1", "a", 11, 16, 2, 1, 0, 0.0), ("u1", "a", 17, 24, 3, 1, 0, 0.0), ("u1", "a", 25, 30, 1, 0, 0, 0.0)]
