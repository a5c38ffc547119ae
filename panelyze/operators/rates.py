"""Per-capita rates, period baselines and above-baseline labels.

The baseline of a period is the unweighted mean of the rates of all rows in
that period, rounded half up to a whole number.  It is computed as an
aggregate with one row per period and joined back with a broadcast, not as a
window over the period: a window would send each whole period (a ninth of a
nine-year panel) through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions import label_above, rate_per


def with_rate(df: DataFrame, count: str = "incidents", population: str = "population",
              per: int = 100_000, out: str = "rate") -> DataFrame:
    """Add ``out``: events per ``per`` people, floored; NULL for a NULL or zero population."""
    return df.withColumn(out, rate_per(count, population, per))


def period_baselines(df: DataFrame, period: str = "period", rate: str = "rate") -> DataFrame:
    """One row per period: the rounded mean of the non-NULL rates (NULL if none)."""
    return df.groupBy(period).agg(F.round(F.avg(rate)).alias("baseline"))


def with_baseline(df: DataFrame, period: str = "period", rate: str = "rate") -> DataFrame:
    """Attach each row's period baseline; every input row is kept.

    The baseline table has one row per distinct period, so it is broadcast.
    """
    baselines = period_baselines(df, period, rate).withColumnRenamed(period, "_bperiod")
    return (df.join(F.broadcast(baselines), F.col(period).eqNullSafe(F.col("_bperiod")), "left")
            .drop("_bperiod"))


def baseline_gap(df: DataFrame, rate: str = "rate", baseline: str = "baseline",
                 out: str = "gap") -> DataFrame:
    """Add the signed distance of the rate from its baseline (NULL for a NULL rate)."""
    return df.withColumn(out, F.col(rate) - F.col(baseline))


def label_rows(df: DataFrame, count: str = "incidents", population: str = "population",
               period: str = "period", per: int = 100_000) -> DataFrame:
    """Add rate, baseline, label (1.0 strictly above the baseline) and gap."""
    labelled = with_baseline(with_rate(df, count, population, per), period)
    return baseline_gap(labelled.withColumn("label", label_above("rate", "baseline")))


def pct_change(df: DataFrame, value: str, order_by: str,
               partition_by: Sequence[str] = (), out: str = "pct_change") -> DataFrame:
    """Add the change from the previous row as a fraction: value / previous - 1.

    The previous row is the nearest lower ``order_by`` within the partition, so
    a missing period is stepped over.  NULL for the first row, for NULL values
    and after a zero.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    prev = F.lag(F.col(value)).over(w)
    change = F.when(prev != 0, F.col(value).cast("double") / prev.cast("double") - 1)
    return df.withColumn(out, change)


def top_per_period(df: DataFrame, k: int, period: str = "period", value: str = "rate",
                   tie_break: str = "place_id") -> DataFrame:
    """The ``k`` rows with the highest ``value`` in each period, ranked 1..k.

    ``row_number`` filtered to k lets Spark insert a partial group limit before
    the shuffle, so each task forwards at most k rows per period.
    """
    w = Window.partitionBy(period).orderBy(F.col(value).desc(), F.col(tie_break).asc())
    return (df.where(F.col(value).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def score_from_previous(labelled: DataFrame, entity: str = "place_id",
                        period: str = "period", per: int = 100_000) -> DataFrame:
    """A naive forecast to evaluate metrics on: each row is scored by its
    entity's previous period.

    score is the previous rate / ``per`` (NULL if that rate is NULL),
    prediction the previous label, label this row's label.  An entity's first
    period gives no row.
    """
    w = Window.partitionBy(entity).orderBy(period)
    return (labelled
            .select(entity, period, "label",
                    F.lag("rate").over(w).alias("_prev_rate"),
                    F.lag("label").over(w).alias("prediction"),
                    F.row_number().over(w).alias("_pos"))
            .where(F.col("_pos") > 1)
            .select(entity, period, "label",
                    (F.col("_prev_rate").cast("double") / F.lit(float(per))).alias("score"),
                    "prediction"))
