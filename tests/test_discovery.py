"""Keys, paths to payment and the examination model against brute force, on rows made up for the tests."""

import datetime as dt
import random
from itertools import combinations, permutations

import numpy as np
import pytest

from tapline.operators import paths
from tapline.operators import dependencies
from tapline.operators.dependencies import keys_and_dependencies
from tapline.operators.examination import examination_model
from tapline.operators.paths import paths_to_payment
from tapline.sources.sinks import kept_table

NAN = float("nan")


def plain_dependencies(rows, names):
    rows = list({tuple("nan" if v != v else v for v in r) for r in rows})

    def groups(columns):
        return len({tuple(r[c] for c in columns) for r in rows})

    out = set()
    for target in [None, *range(len(names))]:
        found = []
        for n in range(len(names) + 1):
            for columns in combinations([c for c in range(len(names)) if c != target], n):
                whole = range(len(names)) if target is None else {*columns, target}
                if not any(set(f) <= set(columns) for f in found) and groups(columns) == groups(whole):
                    found.append(columns)
        out |= {(",".join(names[c] for c in f), None if target is None else names[target]) for f in found}
    return out


@pytest.mark.parametrize("sample_rows", [1, 20, 10_000])
def test_keys_and_dependencies_match_brute_force(spark, sample_rows):
    dice = random.Random(3)
    rows = [(a, b, None if a == 2 else "x", float(a * 3 + b) if a else NAN, "same", dice.choice([None, "", "é"]))
            for a in range(4) for b in range(5) for _ in range(2)]
    table = spark.createDataFrame(rows * 2, "a int, b int, c string, d double, e string, f string")
    found = [tuple(r) for r in keys_and_dependencies(table, sample_rows).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_dependencies(rows, table.columns)


def test_tables_of_one_row_and_none(spark):
    table = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert {tuple(r) for r in keys_and_dependencies(table).collect()} == {("", None), ("", "a"), ("", "b")}
    assert keys_and_dependencies(table.limit(0)).count() == 0


def test_paths_match_brute_force(spark):
    dice = random.Random(6)
    start = dt.datetime(2025, 1, 1)

    def log(n, offers):
        return [(dice.choice(["u%d" % (i % 30), "u%d" % (i % 30), None]), dice.choice(offers),
                 start + dt.timedelta(days=dice.randrange(40)) if dice.random() < 0.97 else None) for i in range(n)]

    prints, pays = log(1500, ["a", "b", "c", "d", None]), log(60, ["a", None])
    schema = "user_id string, value_prop_id string, timestamp timestamp_ntz"
    found = {tuple(r.path): (r.payers, r.viewers) for r in
             paths_to_payment(spark.createDataFrame(prints * 2, schema), spark.createDataFrame(pays, schema), least=3, least_percent=20).collect()}
    seen, paid = {}, {}
    for user, offer, at in prints:
        if user and offer and at:
            seen.setdefault(user, {}).setdefault(offer, set()).add((at - start).days)
    for user, _, at in pays:
        if user and at:
            paid.setdefault(user, set()).add((at - start).days)
    wanted = {}
    for n in range(1, 5):
        for path in permutations("abcd", n):
            viewers = payers = 0
            for user, days in seen.items():
                ends = days.get(path[0], set())
                for offer in path[1:]:
                    ends = {d for d in days.get(offer, ()) if any(1 <= d - e <= 7 for e in ends)}
                viewers += bool(ends)
                payers += any(0 <= p - e <= 7 for e in ends for p in paid.get(user, ()))
            if payers >= max(3, 0.2 * len(paid)):
                wanted[path] = (payers, viewers)
    assert found == wanted and max(map(len, found)) > 2


def test_tables_kept_for_paths_are_no_larger_than_the_log(spark, monkeypatch):
    kept = []

    def counted(df, name):
        table = kept_table(df, name)
        kept.append(table.count())
        return table

    monkeypatch.setattr(paths, "kept_table", counted)
    start = dt.datetime(2025, 1, 1)
    prints = [(f"u{u}", offer, start + dt.timedelta(days=d)) for u in range(3) for offer in "abcd" for d in range(70)]
    # offer e is seen on the day of payment alone, so no other offer comes between it and the payment
    prints += [(f"u{u}", "e", start + dt.timedelta(days=64)) for u in range(3)]
    pays = [(f"u{u}", None, start + dt.timedelta(days=64)) for u in range(3)]
    schema = "user_id string, value_prop_id string, timestamp timestamp_ntz"
    found = {tuple(r.path): (r.payers, r.viewers) for r in paths_to_payment(
        spark.createDataFrame(prints, schema), spark.createDataFrame(pays, schema), least=3).collect()}
    offers = [p for n in range(1, 5) for p in permutations("abcd", n)]
    assert found == dict.fromkeys([*offers, *[(*p, "e") for p in offers], ("e",)], (3, 3))
    assert max(kept) <= len(prints)


def log_likelihood(rows):
    return sum(c * np.log(max(p, 1e-300)) + (n - c) * np.log(max(1 - p, 1e-300)) for n, c, p in rows)


def test_planted_examination_is_found(spark):
    dice = np.random.default_rng(5)
    examined, appeal = [1.0, 0.7, 0.4, 0.15], dict(zip("abcdef", [0.6, 0.3, 0.2, 0.1, 0.05, 0.02]))
    cells = [(item, float(p), 200_000, int(dice.binomial(200_000, a * e))) for item, a in appeal.items() for p, e in enumerate(examined)]
    cells += [("new", 3.0, 1, 1), ("never", 0.0, 50, 0), (None, 1.0, 9, 9), ("a", None, 9, 9), ("a", 8.0, 5, 0)]
    schema = "value_prop_id string, position double, impressions long, clicks long"
    found = examination_model(spark.createDataFrame(cells, schema)).collect()
    assert len(found) == len(cells) - 2 and max(r.examination for r in found) == 1
    for r in found:
        if r.value_prop_id in appeal:
            assert r.appeal == pytest.approx(appeal[r.value_prop_id], rel=0.05)
            assert r.examination == pytest.approx(([*examined] + [0] * 5)[int(r.position)], rel=0.03)
    best = log_likelihood([(n, c, appeal[i] * examined[int(p)] if i in appeal and p is not None and p < 4 else c / n)
                           for i, p, n, c in cells if i and p is not None])
    assert log_likelihood([(r.impressions, r.clicks, r.appeal * r.examination) for r in found]) >= best - 2.5


def test_no_step_in_any_direction_improves_the_model(spark):
    dice = np.random.default_rng(9)
    cells = [(f"i{i}", float(p), int(n), int(dice.binomial(n, min(1, 0.9 ** p * (i % 7) / 6))))
             for i in range(40) for p in range(5) for n in [dice.integers(1, 12)]]
    schema = "value_prop_id string, position double, impressions long, clicks long"
    found = examination_model(spark.createDataFrame(cells, schema)).collect()
    chance = [(r.impressions, r.clicks, r.examination, r.appeal, r.value_prop_id, r.position) for r in found]
    best = log_likelihood([(n, c, e * a) for n, c, e, a, *_ in chance])
    for at in {*(r.value_prop_id for r in found), *(r.position for r in found)}:
        for factor in (0.9, 0.99, 1.01, 1.1):
            moved = [(n, c, min(1, e * factor if p == at else e) * min(1, a * factor if i == at else a)) for n, c, e, a, i, p in chance]
            assert log_likelihood(moved) <= best + 0.01


def test_without_clicks_nothing_is_appealing(spark):
    cells = spark.createDataFrame([("a", 1.0, 5, 0)], "value_prop_id string, position double, impressions long, clicks long")
    assert [(r.examination, r.appeal) for r in examination_model(cells).collect()] == [(1.0, 0.0)]
    assert examination_model(cells.limit(0)).count() == 0


def test_rows_that_refute_a_set_spare_further_searches(spark, monkeypatch):
    # "b" follows from "a" but for two rows, which a small sample misses
    rows = [(i, i // 4, i // 4 % 50, i % 3, i % 7) for i in range(2000)] + [(2000, 7, 49, 0, 0), (2001, 9, 48, 1, 1)]
    table = spark.createDataFrame(rows, "id int, a int, b int, c int, d int")
    tried, search = [], dependencies._refuting_rows
    monkeypatch.setattr(dependencies, "_refuting_rows", lambda *given: tried.append(given[2:]) or search(*given))
    found = {tuple(r) for r in keys_and_dependencies(table, 50, 500).collect()}
    assert found == plain_dependencies(rows, table.columns)
    on_all_rows = [pair for wanted, share in tried if share == 1 for pair in wanted]
    assert len(on_all_rows) == len(set(on_all_rows)) <= len(found) + 5
