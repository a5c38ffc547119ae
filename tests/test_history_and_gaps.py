"""Value history and gap filling on small hand-made series."""

from __future__ import annotations

import datetime as dt

from panelyze.operators.gaps import fill_gaps
from panelyze.operators.history import value_history, values_as_of
from panelyze.sources.tables import OBSERVATIONS


def _day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def _history(spark, deliveries):
    """``deliveries``: (day, batch, value) of one point."""
    rows = [("p", "persons_count", "2015", v, None, "m", b, _day(d)) for d, b, v in deliveries]
    return value_history(spark.createDataFrame(rows, OBSERVATIONS))


def test_returning_value_starts_a_stretch_and_a_repeat_does_not(spark):
    history = _history(spark, [(9, 4, 1.0), (0, 1, 1.0), (3, 2, 1.0), (5, 3, 2.0), (5, 3, 2.0), (7, 3, None)])
    got = [(r["version"], r["value"], r["valid_from"], r["valid_to"]) for r in history.orderBy("version").collect()]
    assert got == [(1, 1.0, _day(0), _day(5)), (2, 2.0, _day(5), _day(9)), (3, 1.0, _day(9), None)]


def test_joint_arrivals_take_highest_batch_then_value(spark):
    history = _history(spark, [(0, 1, 9.0), (0, 2, 3.0), (0, 2, 4.0)])
    assert [(r["value"], r["valid_to"]) for r in history.collect()] == [(4.0, None)]


def test_values_as_of_past_dates(spark):
    history = _history(spark, [(0, 1, 1.0), (5, 2, 2.0)])
    values = {d: [r["value"] for r in values_as_of(history, str(_day(d))).collect()] for d in (-1, 0, 4, 5, 99)}
    assert values == {-1: [], 0: [1.0], 4: [1.0], 5: [2.0], 99: [2.0]}


def _filled(spark, values, periods=range(2011, 2015)):
    points = spark.createDataFrame([("p", "v", y, v) for y, v in values.items()],
                                   "place_id string, variable string, period int, value double")
    return {r["period"]: (r["value"], r["filled"]) for r in fill_gaps(points, periods).collect()}


def test_gaps_lie_on_the_line_between_neighbours(spark):
    assert _filled(spark, {2008: 0.0, 2012: 8.0, 2014: 4.0}) == {
        2011: (6.0, True), 2012: (8.0, False), 2013: (6.0, True), 2014: (4.0, False)}


def test_nothing_is_filled_outside_a_series(spark):
    assert _filled(spark, {2012: 1.0, 2013: 2.0}) == {2012: (1.0, False), 2013: (2.0, False)}
    assert _filled(spark, {2001: 1.0, 2030: 30.0}, [2011, 2012]) == {2011: (11.0, True), 2012: (12.0, True)}
    assert _filled(spark, {2001: 1.0, 2005: 2.0}) == {}
