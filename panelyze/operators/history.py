"""The history of resolved values: what each series point was worth, and when.

A point's value changes as deliveries arrive.  The history keeps one row per
unbroken stretch of time with the same value, so panels and models can be
rebuilt as of any past date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.operators.observations import POINT_KEY, usable_annual_rows


def value_history(observations: DataFrame) -> DataFrame:
    """One row per point and stretch: version (from 1), value, valid_from, valid_to.

    Among rows that arrived together, the highest batch and then the highest
    value count, as in ``resolve_points``; the rows whose ``valid_to`` is NULL
    are the resolved values.  A row without an arrival time was always there
    (``valid_from`` is NULL).

    Repeats and competing values are combined in each task before the shuffle,
    so a point is ordered over its distinct arrival times, not over its rows.
    """
    arrivals = (usable_annual_rows(observations)
                .groupBy(*POINT_KEY, "ingested_at")
                .agg(F.max(F.struct("batch_id", "value"))["value"].alias("value")))
    in_time = Window.partitionBy(*POINT_KEY).orderBy(F.col("ingested_at").asc_nulls_first())
    stretches = (arrivals
                 .withColumn("_before", F.lag("value").over(in_time))
                 .where(F.col("_before").isNull() | (F.col("_before") != F.col("value"))))
    return stretches.select(
        *POINT_KEY, F.row_number().over(in_time).cast("bigint").alias("version"), "value",
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_time).alias("valid_to"))


def values_as_of(history: DataFrame, instant: str | Column) -> DataFrame:
    """The value that each point had at ``instant``; points not yet delivered are absent.

    ``instant`` is a timestamp column or a text such as ``2015-06-30 00:00:00``,
    read in the session's time zone.
    """
    at = F.lit(instant).cast("timestamp") if isinstance(instant, str) else instant
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    current = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return history.where(begun & current).select(*POINT_KEY, "value")
