"""Rates, baselines, labels and changes on hand-made panels."""

from __future__ import annotations

from panelyze.operators.rates import label_rows, pct_change, top_per_period


def test_rate_baseline_label(spark):
    rows = [("A", 2011, 100000, 7), ("B", 2011, 100000, 3), ("C", 2011, 0, 5),
            ("A", 2012, 1000, 1), ("B", 2012, 100000, 300), ("C", 2012, 2000, 4)]
    df = spark.createDataFrame(rows, "entity string, period int, population long, incidents long")
    got = {(r["entity"], r["period"]): (r["rate"], r["baseline"], r["label"], r["gap"])
           for r in label_rows(df).collect()}
    assert got == {
        ("A", 2011): (6, 5.0, 1.0, 1.0),      # 7 per 100,000 floors to 6 in floating point
        ("B", 2011): (3, 5.0, 0.0, -2.0),     # mean 4.5 rounds half up to 5
        ("C", 2011): (None, 5.0, 0.0, None),  # zero population: no rate, label 0
        ("A", 2012): (100, 200.0, 0.0, -100.0),  # unweighted mean of rates
        ("B", 2012): (300, 200.0, 1.0, 100.0),
        ("C", 2012): (200, 200.0, 0.0, 0.0),  # a tie is not above
    }


def test_label_rows_keeps_every_row_and_null_periods(spark):
    rows = [("A", None, 10, 1), ("A", 2011, 10, 1), ("A", 2011, 10, 1)]
    df = spark.createDataFrame(rows, "entity string, period int, population long, incidents long")
    assert label_rows(df).count() == 3


def test_pct_change_steps_over_gaps_and_zeros(spark):
    df = spark.createDataFrame([(1, 2), (2, None), (3, 4), (4, 0), (5, 1)], "t int, v long")
    got = [r["pct_change"] for r in pct_change(df, "v", "t").orderBy("t").collect()]
    assert got == [None, None, None, -1.0, None]


def test_top_per_period_breaks_ties_by_id(spark):
    rows = [(2011, "b", 5), (2011, "a", 5), (2011, "c", 9), (2011, "d", None), (2012, "a", 1)]
    df = spark.createDataFrame(rows, "period int, place_id string, rate long")
    got = [(r["period"], r["rank"], r["place_id"]) for r in
           top_per_period(df, 2).orderBy("period", "rank").collect()]
    assert got == [(2011, 1, "c"), (2011, 2, "a"), (2012, 1, "a")]


def test_expand_copies_in_chunks(spark):
    from panelyze.plans.uploads import expand_copies
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1)], "k string, n long")
    got = sorted(r["k"] for r in expand_copies(df, "n", chunk=3).collect())
    assert got == ["a"] * 7 + ["c"]
