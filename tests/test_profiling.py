"""describe()-style statistics against numpy and hand-made cases."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelyze.operators import profiling
from panelyze.operators.ordering import exact_quantiles, running_totals


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profiling.describe_numeric(df, {"x": F.col("x")}).first()
    assert r["count"] == 4 and r["mean"] == 2.5
    assert r["std"] == pytest.approx(1.2909944487358056)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    assert profiling.null_counts(df).first()["n_missing"] == 2
    assert profiling.describe_numeric(df, {"x": F.col("x")}).first()["mean"] == 1.0
    assert profiling.rows_with_missing(df).count() == 2


def test_top_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "s string")
    r = profiling.describe_categorical(df, ["s"]).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (4, 2, "a", 2)


def test_exact_quantiles_match_numpy_per_group(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 50))) for g in ("a", "b", "c") for _ in range(rng.randint(1, 120))]
    got = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"),
                                              ["g"], "v").collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g]
        assert got[g]["count"] == len(vals)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, q)))


def test_running_totals_across_many_slices(spark):
    rows = [(i, 1) for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, one int")
    got = running_totals(df, ["k"], ["one"], num_slices=7).collect()
    assert all(r["cum_one"] == r["k"] + 1 for r in got)


def test_overview_lists_columns_in_order(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a bigint, b string, c double")
    got = [(r["position"], r["column_name"], r["data_type"], r["n_rows"])
           for r in profiling.table_overview(df).collect()]
    assert got == [(1, "a", "bigint", 1), (2, "b", "string", 1), (3, "c", "double", 1)]


def test_approx_quantiles_within_rank_error(spark):
    vals = [float(i) for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profiling.approx_quantiles(df, ["x"]).first()
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert abs(vals.index(r[name]) - q * len(vals)) <= 0.01 * len(vals)
    assert not math.isnan(r["q50"])


def test_variable_quantiles_within_rank_error(spark, data_dir):
    import os
    from panelyze.plans import series
    folder = os.path.join(data_dir, "sf0.001")
    values = {}
    for r in series._annual_values(spark, folder).collect():
        values.setdefault(r["variable"], []).append(r["value"])
    for r in series.variable_value_quantiles_approx(spark, folder).collect():
        vals = sorted(values[r["variable"]])
        n = len(vals)
        assert r["count"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            positions = [i for i, v in enumerate(vals) if v == r[name]]
            assert positions, "the estimate must be an observed value"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_narrowed_quartiles_are_exact(spark):
    """Large groups, for this sketch, with ties, a hot value and unlike scales."""
    rng = np.random.default_rng(5)
    groups = {"even": rng.integers(0, 500, 4001).astype(float), "hot": np.where(rng.random(3000) < 0.6, 7.0, rng.normal(0, 1e6, 3000)),
              "long": rng.lognormal(0, 3, 5003), "one": np.array([4.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    long = spark.createDataFrame(rows, "g string, value double").repartition(7)
    got = {r["g"]: r for r in profiling.describe_values(long, ["g"], accuracy=50).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert [got[g][c] for c in ("q25", "q50", "q75")] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12)
        assert got[g]["count"] == len(values)
        assert got[g]["std"] == (pytest.approx(values.std(ddof=1)) if len(values) > 1 else None)
