"""The panel build on hand-made observations."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelyze.operators import panel as panel_ops
from panelyze.operators.observations import PANEL_VARIABLES, revised_observations
from panelyze.sources.tables import CODES, OBSERVATIONS, PLACES, read_table

VARS = {"persons_count": "population", "income_median": "income",
        "age_median": "age", "incident_count": "incidents"}


def _obs(spark, rows):
    t0 = dt.datetime(2020, 1, 1)
    full = [(p, v, d, val, None, "m", b, t0 + dt.timedelta(days=day)) for p, v, d, val, b, day in rows]
    return spark.createDataFrame(full, OBSERVATIONS)


def _series(place, periods, value=10.0, skip=()):
    return [(place, v, str(y), value, 1, 0) for v in VARS for y in periods if (v, y) not in skip]


@pytest.fixture
def places(spark):
    # Invented places; "Twin" is a display name held by two places.
    return spark.createDataFrame([
        ("c", None, "Country", ["Land"]), ("s1", "c", "State", ["Twin"]),
        ("s2", "c", "State", ["Twin"]), ("s3", "c", "State", [" Padded"]),
    ], PLACES)


@pytest.fixture
def codes(spark):
    return spark.createDataFrame([("Twin", "TW")], CODES)


def test_gap_outside_requested_years_drops_place(spark, places, codes):
    rows = _series("s1", range(2010, 2013)) + _series("s2", range(2010, 2013), skip={("age_median", 2010)})
    obs = _obs(spark, rows)
    sel = places.where(F.col("place_type") == "State")
    got = panel_ops.build_panel(obs, places, codes, sel, periods=[2011, 2012]).collect()
    assert sorted((r["place_id"], r["period"]) for r in got) == [("s1", 2011), ("s1", 2012)]
    assert {r["code"] for r in got} == {"TW"}


def test_latest_arrival_then_batch_then_value(spark, places, codes):
    rows = _series("s1", [2011])
    rows = [r for r in rows if r[1] != "persons_count"] + [
        ("s1", "persons_count", "2011", 5.0, 9, 1),     # later arrival wins over higher batch
        ("s1", "persons_count", "2011", 7.0, 99, 0),
        ("s1", "persons_count", " 2011", 6.0, 9, 1),    # same arrival and batch: higher value wins
        ("s1", "persons_count", "2011", float("nan"), 9, 5),  # unusable, ignored
    ]
    got = panel_ops.build_panel(_obs(spark, rows), places, codes, places.where("place_id = 's1'"),
                                periods=[2011]).first()
    assert got["population"] == 6


def test_missing_requested_period_fails(spark, places, codes):
    obs = _obs(spark, _series("s1", [2011]))
    with pytest.raises(Exception, match="requested periods"):
        panel_ops.build_panel(obs, places, codes, places.where("place_id = 's1'"),
                              periods=[2011, 2012]).collect()


def test_merge_by_name_multiplies_shared_names(spark, places):
    obs = _obs(spark, _series("s1", [2011]) + _series("s2", [2011], value=20.0))
    got = panel_ops.merge_by_name(obs, places, places.where(F.col("place_type") == "State"), [2011]).collect()
    assert len(got) == 16   # 2 places sharing a name, joined across 4 variables
    assert all(r["entity"] == "Twin" for r in got)


def test_incomplete_places_lists_missing_years(spark, places):
    rows = _series("s1", [2010, 2011]) + _series("s2", [2011], skip={("income_median", 2011)})
    sel = places.where(F.col("place_type") == "State")
    got = {(r["place_id"], r["variable"]): list(r["missing_periods"])
           for r in panel_ops.incomplete_places(_obs(spark, rows), sel, list(VARS)).collect()}
    assert got[("s2", "income_median")] == [2010, 2011]
    assert got[("s2", "persons_count")] == [2010]
    assert got[("s3", "age_median")] == [2010, 2011]
    assert not any(k[0] == "s1" for k in got)


def test_few_and_many_places_resolve_alike(spark, data_dir):
    observations = read_table(spark, f"{data_dir}/odd", "observations")
    places = read_table(spark, f"{data_dir}/odd", "places").where("place_type = 'State'")
    one, two = (panel_ops.resolved_for(observations, places, list(PANEL_VARIABLES), few=few).collect() for few in (0, 10_000))
    assert one and Counter(map(tuple, one)) == Counter(map(tuple, two))


def test_revisions_count_values_and_batches_without_copying_rows(spark):
    rows = [("a", "persons_count", "2012", v, b, b) for v, b in [(1.0, 1), (1.0, 2), (2.0, 2), (2.0, 2), (3.0, 1), (None, 9)]]
    found = revised_observations(_obs(spark, [*rows, *[("b", "persons_count", "2012", 5.0, b, b) for b in (1, 2)]]))
    (r,) = found.collect()
    assert (r["place_id"], r["n_values"], r["min_value"], r["max_value"], r["n_batches"]) == ("a", 3, 1.0, 3.0, 2)
    assert (r["last_ingested_at"] - r["first_ingested_at"]).days == 1
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
