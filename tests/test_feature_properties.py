"""The feature table against a brute-force implementation on random small logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapline.operators.backfill import daily_backfill
from tapline.operators.features import feature_table
from tests.conftest import spark_rows

EV = "user_id string, value_prop_id string, timestamp timestamp_ntz"
PAY = "user_id string, value_prop_id string, timestamp timestamp_ntz, amount double"

users = st.sampled_from(["u1", "u2", " u1", None])
items = st.sampled_from(["a", "A", "b", None])
days = st.one_of(st.none(), st.integers(0, 40).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)))
amounts = st.sampled_from([None, 1.5, 2.0, -3.0, 0.0])
events = st.lists(st.tuples(users, items, days), max_size=25)
payments = st.lists(st.tuples(users, items, days, amounts), max_size=10)


def brute_force(prints, taps, pays, anchor=None):
    dated = [t for _, _, t in prints if t is not None]
    if not dated:
        return []
    anchor = anchor or max(dated)
    recent, history = anchor - dt.timedelta(days=7), anchor - dt.timedelta(days=21)
    clicked = {(u, i, t) for u, i, t in taps if t is not None}

    def in_history(t):
        return t is not None and history <= t < recent

    def features(u, i):
        if u is None or i is None:
            return 0, 0, 0, 0.0
        count = lambda rows: sum(1 for r in rows if r[0] == u and r[1] == i and in_history(r[2]))
        paid = [r[3] for r in pays if r[0] == u and r[1] == i and in_history(r[2]) and r[3] is not None]
        return count(prints), count(taps), count(pays), float(sum(paid))

    return [(u, i, t, int((u, i, t) in clicked), *features(u, i))
            for u, i, t in prints if t is not None and recent <= t <= anchor]


def _key(row):
    return tuple("" if x is None else str(x) for x in row)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prints=events, taps=events, pays=payments)
def test_feature_table_matches_brute_force(spark, prints, taps, pays):
    got = spark_rows(feature_table(spark.createDataFrame(prints, EV), spark.createDataFrame(taps, EV),
                                   spark.createDataFrame(pays, PAY), chunk=2))
    want = brute_force(prints, taps, pays)
    assert sorted(got, key=_key) == sorted(want, key=_key)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prints=events, taps=events, pays=payments)
def test_daily_backfill_matches_brute_force(spark, prints, taps, pays):
    got = spark_rows(daily_backfill(spark.createDataFrame(prints, EV), spark.createDataFrame(taps, EV),
                                    spark.createDataFrame(pays, PAY), chunk=2))
    dated = [t for _, _, t in prints if t is not None]
    want = []
    if dated:
        day = min(dated) + dt.timedelta(days=21)
        while day <= max(dated):
            want += [(day, *row) for row in brute_force(prints, taps, pays, anchor=day)]
            day += dt.timedelta(days=1)
    assert sorted(got, key=_key) == sorted(want, key=_key)
