"""Filling gaps inside yearly series from their neighbouring years."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(points: DataFrame, periods: Sequence[int]) -> DataFrame:
    """The points of the requested ``periods`` (a run of years) with inner gaps filled.

    ``points`` has one row per place_id, variable and period; values outside
    the requested years also serve as neighbours.  A missing value lies on the
    straight line between the nearest earlier and later ones.  Nothing is added
    before a series' first value or after its last.  Adds ``filled``.

    Every point brings forth the gap that follows it, so a gap costs no join
    with a calendar.
    """
    first, last = min(periods), max(periods)
    series = Window.partitionBy("place_id", "variable").orderBy("period")
    start = F.greatest(F.col("period") + 1, F.lit(first))
    end = F.least(F.col("_next_period") - 1, F.lit(last))
    inner = F.col("_next_period").isNotNull() & (start <= end)
    gap = F.when(inner, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))
    rise, years = F.col("_next_value") - F.col("value"), F.col("_next_period") - F.col("period")
    filled = F.transform(gap, lambda p: F.struct(
        p.alias("period"), (F.col("value") + rise * (p - F.col("period")) / years).alias("value"),
        F.lit(True).alias("filled")))
    own = F.array(F.struct("period", "value", F.lit(False).alias("filled")))
    return (points
            .withColumn("_next_period", F.lead("period").over(series))
            .withColumn("_next_value", F.lead("value").over(series))
            .select("place_id", "variable", F.inline(F.concat(own, filled)))
            .where(F.col("period").between(first, last)))


def complete_rows(points: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """One row per place and period that has every variable, with ``n_filled``."""
    cells = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(name) for v, name in variables.items()]
    rows = points.groupBy("place_id", "period").agg(*cells, F.count_if("filled").cast("int").alias("n_filled"))
    return rows.dropna(subset=list(variables.values()))
