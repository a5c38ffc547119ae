"""Order-dependent aggregates that stay distributed.

Running totals in a global order (ROC curves, rank-based AUC, exact order
statistics) are usually written as a window without PARTITION BY, which pulls
every row into one task.  Here the rows are range-partitioned on the order
key instead: each task sums its own slice, and the totals of earlier slices
are added as offsets.  The sliced rows are written once, so every consumer sees
the same assignment of rows to slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.session import materialize, shuffle_partitions

_PID = "_slice"


def running_totals(df: DataFrame, order_by: Sequence[str], sums: Sequence[str],
                   group_by: Sequence[str] = (), descending: bool = False,
                   num_slices: int | None = None, totals: bool = False) -> DataFrame:
    """Add ``cum_<c>``: the inclusive running total of each column in ``sums``.

    Rows are ordered by ``order_by`` (ascending, or descending when asked);
    with ``group_by`` the totals restart for every group.  ``totals`` also adds
    ``total_<c>``, the sum over the whole table or group.  The order key should
    be unique within a group (aggregate duplicates first), since rows with an
    equal key would otherwise be summed in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_slices or shuffle_partitions(spark)
    keys = [F.col(c) for c in group_by] + [
        F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()
        for c in order_by
    ]
    ranged = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id())
    # The slice of each row must be the same for the running sums and for the
    # slice totals.  Range bounds come from sampling, which can differ between
    # two executions of the plan, so the sliced rows are written once and both
    # read that table.
    ranged = materialize(ranged, "running_total_slices")
    # A large group spans many slices, and all work on rows is done per slice and group.
    part = [_PID, *group_by]
    local = Window.partitionBy(*part).orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select(
        "*", *[F.sum(c).over(local).alias(f"_local_{c}") for c in sums])

    # One row per slice and group: the sum of the group's earlier slices, and of all.
    slice_totals = ranged.groupBy(*part).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*group_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        *part,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_tot_{c}").over(Window.partitionBy(*group_by)).alias(f"total_{c}") for c in sums if totals])
    # Without groups there is one row per slice, which is small enough to send to every task.
    return with_local.join(offsets if group_by else F.broadcast(offsets), part).select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
        *[f"total_{c}" for c in sums if totals])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                    names: Sequence[str] = ("q25", "q50", "q75")) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between order statistics.

    Quantile q sits at position q*(n-1) of the ascending values, counted from 0
    (the rule of pandas ``describe`` and SQL ``quantile_cont``).  Values are first
    collapsed to (group, value, count) with a map-side combine, so a group with a
    third of all rows never lands in one task; positions are then found from
    distributed running counts.  NULL and NaN values must be removed beforehand.
    Returns one row per group with ``count`` and one column per probability.
    """
    counted = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    return quantiles_from_counts(counted, group_cols, value_col, "_n", probabilities, names)


def quantiles_from_counts(counted: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str,
                          probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                          names: Sequence[str] = ("q25", "q50", "q75")) -> DataFrame:
    """:func:`exact_quantiles` from already collapsed (group, value, count) rows."""
    groups = list(group_cols)
    counted = counted.select(*groups, value_col, F.col(count_col).alias("_n"))
    ranked = running_totals(counted, [value_col], ["_n"], group_by=groups, totals=True)
    aggs, finals = quantile_parts(value_col, probabilities, names)
    return (ranked.groupBy(*groups).agg(F.first("total__n").alias("count"), *aggs)
            .select(*groups, "count", *finals))


def quantile_parts(value_col: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                   names: Sequence[str] = ("q25", "q50", "q75")) -> tuple[list[Column], list[Column]]:
    """Aggregates that pick a group's quantiles from (value, _n) rows with their
    running totals, and the columns that interpolate them afterwards."""
    first, last = F.col("cum__n") - F.col("_n"), F.col("cum__n")
    aggs, finals = [], []
    for q, name in zip(probabilities, names, strict=True):
        pos = F.lit(q) * (F.col("total__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when((first <= lo) & (lo < last), F.col(value_col))).alias(f"_lo_{name}"),
                 F.max(F.when((first <= hi) & (hi < last), F.col(value_col))).alias(f"_hi_{name}"),
                 F.first(pos - lo).alias(f"_frac_{name}")]
        finals.append((F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))
                       * F.col(f"_frac_{name}")).alias(name))
    return aggs, finals
