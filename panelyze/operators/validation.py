"""Row checks that route raw observations to a clean or a quarantine table.

Each row gets the first rule it breaks as ``reason`` (NULL when it passes).
The place lookup is an outer join on place_id; Spark's adaptive execution
splits a hot place (the national series holds a large share of the rows)
across tasks instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.functions import is_missing_number, trimmed
from panelyze.operators.observations import KNOWN_VARIABLES

OBSERVATION_COLUMNS = ("place_id", "variable", "obs_date", "value", "batch_id", "ingested_at")

# Annual (YYYY) or monthly (YYYY-MM with a month 01-12) dates.
DATE_PATTERN = r"^[0-9]{4}(-(0[1-9]|1[0-2]))?\z"


def observation_reason(known_place: F.Column) -> F.Column:
    """The first rule an observation breaks, or NULL."""
    return (F.when(~known_place, "unknown_place")
            .when(~F.coalesce(F.col("variable").isin(*KNOWN_VARIABLES), F.lit(False)), "unknown_variable")
            .when(~F.coalesce(trimmed("obs_date").rlike(DATE_PATTERN), F.lit(False)), "bad_date")
            .when(is_missing_number("value"), "missing_value")
            .when(F.col("value") < 0, "negative_value"))


def check_observations(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Every observation with ``reason``; works on batch and streaming inputs alike."""
    known = places.select("place_id", F.lit(True).alias("_known"))
    joined = observations.join(known, "place_id", "left")
    return joined.select(*OBSERVATION_COLUMNS,
                         observation_reason(F.coalesce("_known", F.lit(False))).alias("reason"))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def passing(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")
