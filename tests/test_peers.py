"""Nearest peers against a plain comparison of all pairs."""

from __future__ import annotations

import random
import statistics

from panelyze.operators.peers import nearest_peers

SCHEMA = "period int, place string, a double, b double, c double, rate bigint"
FEATURES = ["a", "b", "c"]


def _expected(rows, k):
    out = set()
    for period in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == period]
        units = [statistics.stdev(col) if len(set(col)) > 1 else None for col in zip(*[r[2:5] for r in own])]
        for r in own:
            def distance(o, r=r):
                return sum(((x - y) / u) ** 2 for x, y, u in zip(r[2:5], o[2:5], units) if u)
            others = sorted((o for o in own if o[1] != r[1]), key=lambda o: (round(distance(o), 12), o[1]))
            out |= {(period, r[1], o[1], o[5]) for o in others[:k]}
    return out


def _check(spark, rows, k, cell_rows):
    found = nearest_peers(spark.createDataFrame(rows, SCHEMA), "period", "place", FEATURES, "rate", k, cell_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, k)


def test_many_cells_with_skewed_features(spark):
    rng = random.Random(5)
    rows = [(p, f"p{i:04}", rng.paretovariate(1.1), rng.gauss(0, 1), float(rng.randrange(4)), i)
            for p, n in ((1, 400), (2, 60)) for i in range(n)]
    _check(spark, rows, 5, cell_rows=12)


def test_ties_equal_rows_small_groups_and_constant_features(spark):
    grid = [(1, f"g{i:03}", float(i % 6), float(i // 6 % 4), 7.0, i) for i in range(72)]
    few = [(2, "only", 1.0, 2.0, 3.0, 1), (3, "x", 1.0, 1.0, 1.0, 1), (3, "é", 1.0, 1.0, 1.0, 2), (3, "z", 1.0, 1.0, 2.0, 3)]
    _check(spark, grid + few, 4, cell_rows=9)


def test_no_rows(spark):
    assert nearest_peers(spark.createDataFrame([], SCHEMA), "period", "place", FEATURES, "rate").count() == 0
