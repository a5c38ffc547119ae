"""Operators over raw statistical observations.

``observations`` holds one row per delivered value: a place, a variable, a
date, the value and its delivery (batch, arrival time).  The same point can be
delivered many times: exact repeats, revisions in later batches and competing
measurement facets.  These operators select annual rows, resolve every point
to one value, and report on coverage, revisions and deliveries.

Every aggregation here is keyed by a high-cardinality key and uses Spark's
partial (map-side) aggregation, so a hot place holding a large share of the
rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions import annual_period, is_usable, utc_year

POINT_KEY = ["place_id", "variable", "period"]

# The four series the panel is built from, and their column names in the panel.
PANEL_VARIABLES = {
    "persons_count": "population",
    "income_median": "income",
    "age_median": "age",
    "incident_count": "incidents",
}

# Every variable a delivery may carry.
KNOWN_VARIABLES = (
    "persons_count", "income_median", "age_median",
    "incident_count", "household_count", "unemployment_rate",
)


def annual_rows(observations: DataFrame) -> DataFrame:
    """Observations with an annual date, with ``period`` (INT) added."""
    return (observations
            .withColumn("period", annual_period("obs_date"))
            .where(F.col("period").isNotNull()))


def usable_annual_rows(observations: DataFrame,
                       variables: Iterable[str] | None = None) -> DataFrame:
    """Annual observations whose value is neither NULL nor NaN."""
    df = observations
    if variables is not None:
        df = df.where(F.col("variable").isin(*variables))
    return annual_rows(df).where(is_usable("value"))


def resolve_points(observations: DataFrame,
                   variables: Iterable[str] | None = None) -> DataFrame:
    """One value per (place_id, variable, period): the usable annual row that
    arrived last, then the highest batch, then the highest value.

    Returns place_id, variable, period, value, ingested_at.  The choice is a
    single ``max`` over a struct, which Spark aggregates partially per task.
    """
    best = F.max(F.struct("ingested_at", "batch_id", "value")).alias("_best")
    return (usable_annual_rows(observations, variables)
            .groupBy(*POINT_KEY).agg(best)
            .select(*POINT_KEY, F.col("_best.value").alias("value"),
                    F.col("_best.ingested_at").alias("ingested_at")))


def resolve_observations(observations: DataFrame) -> DataFrame:
    """Resolved points with how many rows and distinct values each one had.

    Two aggregation steps: rows are first collapsed per (point, value), which
    makes the distinct-value count a plain count, then per point.
    """
    per_value = (usable_annual_rows(observations)
                 .groupBy(*POINT_KEY, "value")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.max(F.struct("ingested_at", "batch_id")).alias("_last")))
    return (per_value
            .groupBy(*POINT_KEY)
            .agg(F.max(F.struct(F.col("_last.ingested_at").alias("ingested_at"),
                                F.col("_last.batch_id").alias("batch_id"),
                                F.col("value"))).alias("_best"),
                 F.sum("_rows").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_values"))
            .select(*POINT_KEY, F.col("_best.value").alias("value"),
                    F.col("_best.ingested_at").alias("ingested_at"),
                    "n_rows", "n_values"))


def revised_observations(observations: DataFrame) -> DataFrame:
    """Points delivered with two or more distinct usable values.

    Rows are first collapsed per (point, value, batch) with a map-side
    combine.  These are brought together by point once, where the first row of
    each value and of each batch is counted; two distinct counts in one
    aggregation would send every row three times.
    """
    base = (usable_annual_rows(observations)
            .groupBy(*POINT_KEY, "value", "batch_id")
            .agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
            .repartition(*POINT_KEY))
    by_value = Window.partitionBy(*POINT_KEY, "value").orderBy("batch_id")
    by_batch = Window.partitionBy(*POINT_KEY, "batch_id").orderBy("value")
    return (base.withColumn("_new_value", F.row_number().over(by_value) == 1)
            .withColumn("_new_batch", F.row_number().over(by_batch) == 1)
            .groupBy(*POINT_KEY)
            .agg(F.count_if("_new_value").alias("n_values"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.count_if("_new_batch").alias("n_batches"),
                 F.min("_first").alias("first_ingested_at"),
                 F.max("_last").alias("last_ingested_at"))
            .where(F.col("n_values") >= 2))


def series_coverage(observations: DataFrame) -> DataFrame:
    """Per variable and year: places with a usable value, rows, unusable rows."""
    usable = is_usable("value")
    per_place = (annual_rows(observations)
                 .groupBy("variable", "period", "place_id")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.count_if(~usable).alias("_missing"),
                      F.max(usable.cast("int")).alias("_has")))
    return (per_place.groupBy("variable", "period")
            .agg(F.sum("_has").cast("bigint").alias("n_places"),
                 F.sum("_rows").alias("n_rows"),
                 F.sum("_missing").alias("n_missing")))


def series_scan(observations: DataFrame, places: DataFrame, variable: str,
                place_type: str) -> DataFrame:
    """Annual rows of one variable for the places of one type, every row kept."""
    selected = places.where(F.col("place_type") == place_type).select("place_id")
    return (annual_rows(observations.where(F.col("variable") == variable))
            .join(selected, "place_id", "left_semi")
            .select("place_id", "period", "value", "measurement_method",
                    "batch_id", "ingested_at"))


def batch_place_partials(observations: DataFrame) -> DataFrame:
    """Per (batch_id, place_id): rows, arrival range, annual and late rows.

    A row is late when its annual year lies more than two years before the
    UTC year it arrived in.  These partials add up to ``batch_summary`` and are
    also what a streaming monitor accumulates.
    """
    period = annual_period("obs_date")
    late = period.isNotNull() & ((utc_year("ingested_at") - period) > 2)
    return (observations
            .groupBy("batch_id", "place_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.count_if(period.isNotNull()).alias("n_annual"),
                 F.count_if(late).alias("n_late")))


def summarise_batches(partials: DataFrame, pairs_unique: bool = True) -> DataFrame:
    """Fold (batch_id, place_id) partials into one row per batch.

    When a pair can appear in several partial rows (partials written by
    several stream micro-batches), pass ``pairs_unique=False`` to merge them
    first, so that each place is counted once per batch.
    """
    if not pairs_unique:
        partials = (partials.groupBy("batch_id", "place_id")
                    .agg(F.sum("n_rows").alias("n_rows"),
                         F.min("first_ingested_at").alias("first_ingested_at"),
                         F.max("last_ingested_at").alias("last_ingested_at"),
                         F.sum("n_annual").alias("n_annual"),
                         F.sum("n_late").alias("n_late")))
    return (partials.groupBy("batch_id")
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_places"),
                 F.min("first_ingested_at").alias("first_ingested_at"),
                 F.max("last_ingested_at").alias("last_ingested_at"),
                 F.sum("n_annual").alias("n_annual"),
                 F.sum("n_late").alias("n_late")))


def batch_summary(observations: DataFrame) -> DataFrame:
    """One row per delivery batch: size, places, arrival range, annual and late rows."""
    return summarise_batches(batch_place_partials(observations))
