"""Streaming jobs on delivery files built by the tests: the stored result
equals the batch job, also after a stop and restart and after a repeated
delivery."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelyze.operators import observations as obs_ops, panel as panel_ops, validation
from panelyze.operators.rates import label_rows
from panelyze.sources.tables import CODES, OBSERVATIONS, PANEL_UPLOADS, PLACES
from panelyze.streaming import jobs
from tests.oracle import normalise

VARS = ("persons_count", "income_median", "age_median", "incident_count")


def _places(spark):
    # Invented hierarchy: one country, one state, three counties.
    return spark.createDataFrame([
        ("c", None, "Country", ["Land"]), ("s", "c", "State", ["Stateland"]),
        ("k1", "s", "County", ["One"]), ("k2", "s", "County", ["Two"]), ("k3", "s", "County", ["Three"]),
    ], PLACES)


def _deliveries(spark):
    """Three deliveries; the last adds year 2013 for k1 only, which makes k2 incomplete,
    and revises one value."""
    t = dt.datetime(2020, 1, 1)
    d1 = [(p, v, str(y), 100.0 + y, None, "m", 1, t) for p in ("k1", "k2") for v in VARS for y in (2011, 2012)]
    d2 = [(p, v, "2011", float("nan"), None, "m", 2, t + dt.timedelta(days=1)) for p in ("k3",) for v in VARS] + \
         [("zz", "persons_count", "2011-13", -1.0, None, "m", 2, t + dt.timedelta(days=1))]
    d3 = [("k1", v, "2013", 5.0, None, "m", 3, t + dt.timedelta(days=2)) for v in VARS] + \
         [("k1", "persons_count", " 2011", 999.0, None, "m", 3, t + dt.timedelta(days=2))]
    return [spark.createDataFrame(d, OBSERVATIONS) for d in (d1, d2, d3)]


def _land(deliveries, landing, start=0):
    for i, d in enumerate(deliveries, start=start):
        d.coalesce(1).write.parquet(os.path.join(landing, f"delivery-{i:03d}"))


def _same(a, b):
    return normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.select(*a.columns).collect()])


def test_latest_values_survive_restart(spark, scratch_dir):
    ds = _deliveries(spark)
    landing, state = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "state")
    _land(ds[:2], landing)
    jobs.stream_latest_values(spark, landing, state)
    _land(ds[2:], landing, start=2)
    got = jobs.stream_latest_values(spark, landing, state)
    everything = ds[0].unionByName(ds[1]).unionByName(ds[2])
    assert _same(got, obs_ops.resolve_observations(everything))
    assert got.where("place_id = 'k1' AND variable = 'persons_count' AND period = 2011").first()["value"] == 999.0
    # A run with nothing new reads the same table from its snapshot.
    again = jobs.stream_latest_values(spark, landing, state)
    assert _same(again, got)
    assert os.path.isdir(os.path.join(state, "snapshots"))
    # What was stored for earlier deliveries is not read and saved again with each new one.
    assert not os.path.exists(os.path.join(state, "_checkpoint", "state"))


def test_batch_summary_and_validation_streams(spark, scratch_dir):
    ds = _deliveries(spark)
    landing = os.path.join(scratch_dir, "land")
    _land(ds, landing)
    everything = ds[0].unionByName(ds[1]).unionByName(ds[2])
    summary = jobs.stream_batch_summary(spark, landing, os.path.join(scratch_dir, "s1"))
    assert _same(summary, obs_ops.batch_summary(everything))
    places = _places(spark)
    quarantine = jobs.stream_validate_observations(spark, landing, places, os.path.join(scratch_dir, "s2"))
    expected = validation.quarantined(validation.check_observations(everything, places))
    assert _same(quarantine, expected)
    assert {r["reason"] for r in quarantine.collect()} == {"missing_value", "unknown_place"}


@pytest.mark.parametrize("compact_every", [20, 1])
def test_upsert_panel_removes_places_that_become_incomplete(spark, scratch_dir, compact_every):
    ds = _deliveries(spark)
    places = _places(spark)
    codes = spark.createDataFrame([("One", "O1")], CODES)
    counties = places.where(F.col("place_type") == "County")
    landing, state = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "state")
    _land(ds[:2], landing)
    first = jobs.upsert_panel(spark, landing, places, codes, counties, state, compact_every=compact_every)
    assert {r["place_id"] for r in first.collect()} == {"k1", "k2"}
    _land(ds[2:], landing, start=2)
    _land(ds[2:], landing, start=3)          # the same delivery arrives twice
    got = jobs.upsert_panel(spark, landing, places, codes, counties, state, compact_every=compact_every)
    everything = ds[0].unionByName(ds[1]).unionByName(ds[2])
    resolved = panel_ops.resolved_for(everything, counties, list(VARS), materialize=False)
    kept = panel_ops.complete_places(resolved, list(VARS))
    expected = panel_ops.pivot_variables(
        resolved.where(F.col("period").isin(*panel_ops.DEFAULT_PERIODS)).join(kept, "place_id", "left_semi"),
        obs_ops.PANEL_VARIABLES)
    expected = panel_ops.attach_codes(panel_ops.attach_names(expected, places), codes)
    assert _same(got, expected)
    assert {r["place_id"] for r in got.collect()} == {"k1"}
    assert os.path.isdir(os.path.join(state, "panel_snapshots")) == (compact_every == 1)
    # The year that k2 lacked arrives late, with nothing new for k1.
    late = [("k2", v, "2013", 7.0, None, "m", 4, dt.datetime(2021, 1, 1)) for v in VARS]
    _land([spark.createDataFrame(late, OBSERVATIONS)], landing, start=4)
    again = jobs.upsert_panel(spark, landing, places, codes, counties, state, compact_every=compact_every).collect()
    assert sorted((r["place_id"], r["period"]) for r in again) == [(k, y) for k in ("k1", "k2") for y in (2011, 2012, 2013)]
    assert {r["population"] for r in again if r["period"] == 2013} == {5, 7}


def test_points_of_a_panel_are_sorted_in_tasks_of_bounded_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "_ROWS_PER_TASK", 1)
    landing, state = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "state")
    places = _places(spark)
    _land(_deliveries(spark)[:1], landing)
    tasks, gathered = [], jobs._gathered

    def noted(df, rows, *keys):
        out = gathered(df, rows, *keys)
        tasks.append((rows, out.rdd.getNumPartitions()))
        return out

    monkeypatch.setattr(jobs, "_gathered", noted)
    codes = spark.createDataFrame([], CODES)
    assert jobs.upsert_panel(spark, landing, places, codes, places.where("place_type = 'County'"), state).count() == 4
    assert tasks and all(rows == n == 16 for rows, n in tasks)


def test_labels_follow_the_yearly_average(spark, scratch_dir):
    # Invented upload files.
    rows = [(0, 2011, "A", 1000, "1", 1.0, 10, None, "f1.csv"), (1, 2011, "B", 1000, "1", 1.0, 30, None, "f1.csv"),
            (0, 2011, "C", 1000, "1", 1.0, 50, None, "f2.csv"), (1, 2012, "C", 0, "1", 1.0, 5, None, "f2.csv")]
    files = [spark.createDataFrame([r for r in rows if r[-1] == f], PANEL_UPLOADS) for f in ("f1.csv", "f2.csv")]
    landing, state = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "state")
    _land(files[:1], landing)
    early = {r["entity"]: r["label"] for r in jobs.stream_label_panel(spark, landing, state).collect()}
    assert early == {"A": 0.0, "B": 1.0}
    _land(files[1:], landing, start=1)
    got = jobs.stream_label_panel(spark, landing, state)
    labelled = label_rows(files[0].unionByName(files[1]), "incidents", "population", "year")
    expected = labelled.select(*got.columns).withColumn("rate", F.col("rate").cast("bigint"))
    assert _same(got, expected)
    assert {r["entity"]: r["label"] for r in got.where("year = 2011").collect()} == {"A": 0.0, "B": 0.0, "C": 1.0}

    # The average stays at 3,000, so no earlier label is written again.
    def stored():
        return {os.path.join(d, f) for d, _, fs in os.walk(os.path.join(state, "labels")) for f in fs if f.endswith(".parquet")}

    before = stored()
    _land([spark.createDataFrame([(0, 2011, "D", 1000, "1", 1.0, 30, None, "f3.csv")], PANEL_UPLOADS)], landing, start=2)
    assert jobs.stream_label_panel(spark, landing, state).count() == 5
    assert before < stored()
    # It falls to 2,600: B's label is revised, and the rows far from the average stay as they are.
    before = stored()
    _land([spark.createDataFrame([(0, 2011, "E", 1000, "1", 1.0, 10, None, "f4.csv")], PANEL_UPLOADS)], landing, start=3)
    final = {r["entity"]: r["label"] for r in jobs.stream_label_panel(spark, landing, state).where("year = 2011").collect()}
    assert final == {"A": 0.0, "B": 1.0, "C": 1.0, "D": 1.0, "E": 0.0}
    assert len(before - stored()) == 2
