"""Quarantine jobs on small tables written by the test."""

from __future__ import annotations

import datetime as dt
import os

from panelyze.plans import checks
from panelyze.sources.tables import OBSERVATIONS, PLACES


def _tables(spark, folder, observations):
    t = dt.datetime(2020, 1, 1)
    spark.createDataFrame([("c", None, "Country", ["Land"])], PLACES).write.parquet(
        os.path.join(folder, "places.parquet"))
    spark.createDataFrame([(*o, None, "m", 1, t) for o in observations], OBSERVATIONS).write.parquet(
        os.path.join(folder, "observations.parquet"))


def test_every_row_passes(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    _tables(spark, tables, [("c", "persons_count", "2011", 5.0), ("c", "age_median", "2011-12", 0.0)])
    got = checks.validate_observations(spark, tables, os.path.join(scratch_dir, "out"))
    assert got.count() == 0 and "reason" in got.columns
    assert spark.read.parquet(os.path.join(scratch_dir, "out", "status=clean")).count() == 2


def test_first_broken_rule_wins(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    _tables(spark, tables, [("x", "bogus", "FY2015", None), ("c", "bogus", "2011", 1.0),
                            ("c", "age_median", "2011-13", 1.0), ("c", "age_median", " 2011", float("nan")),
                            ("c", "age_median", "2011", -1.0), ("c", "age_median", "2011", 1.0)])
    got = sorted(r["reason"] for r in checks.validate_observations(spark, tables).collect())
    assert got == ["bad_date", "missing_value", "negative_value", "unknown_place", "unknown_variable"]
