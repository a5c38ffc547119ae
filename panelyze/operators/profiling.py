"""Table profiling: shape, types, missing cells and descriptive statistics.

The statistics follow a dataframe ``describe``: count, mean, sample standard
deviation, min, linearly interpolated quartiles and max for numbers; count,
distinct values, most frequent value and its frequency for text.  Output is
one typed row per column.  All statistics of one kind come from one
aggregation, and quartiles are exact but distributed (see ``ordering``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import is_missing_number
from panelyze.operators.ordering import quantile_parts, running_totals
from panelyze.session import materialize

_FLOATING = (T.DoubleType, T.FloatType)


def _missing(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    if isinstance(field.dataType, _FLOATING):
        return is_missing_number(F.col(name))
    return F.col(name).isNull()


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, SQL type name and the table's row count."""
    meta = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields, start=1)])
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.explode(meta).alias("m"), "n_rows")
            .select("m.position", "m.column_name", "m.data_type", "n_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: the number of missing cells (NULL, or NaN in floating columns)."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing"))
                      for c in df.columns])
    return counts.select(F.explode(pairs).alias("p")).select("p.column_name", "p.n_missing")


def rows_with_missing(df: DataFrame) -> DataFrame:
    """The rows with at least one missing cell, unchanged."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | _missing(df, c)
    return df.where(cond)


def melt_numbers(df: DataFrame, columns: Mapping[str, Column],
                 keys: Sequence[str] = ()) -> DataFrame:
    """Long form ``keys..., column_name, value`` of numeric expressions, NULL and NaN dropped."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.cast("double").alias("value"))
        for name, expr in columns.items()]))
    return (df.select(*keys, cells.alias("c"))
            .select(*keys, "c.column_name", "c.value")
            .where(~is_missing_number(F.col("value"))))


def describe_values(long: DataFrame, group_cols: Sequence[str], value: str = "value",
                    exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max of ``value`` per group.

    The quartiles are exact but need no sort of all values.  A first pass takes
    everything else and, from a sketch, two bounds around each quartile.  A second
    one counts the values between the bounds one by one and pools those outside,
    so only about six in ``accuracy`` of a group's values per quartile are ordered.
    With ``exact=False`` the quartiles are the sketch's, and there is one pass.
    """
    groups, quartiles = list(group_cols), (0.25, 0.5, 0.75)
    margin = 3 / accuracy  # the sketch's rank error is at most 1 / accuracy
    wanted = [q + side for q in quartiles for side in (-margin, margin)] if exact else list(quartiles)
    sketched = long.groupBy(*groups).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.percentile_approx(value, wanted, accuracy).alias("_q"), F.max(value).alias("max"))
    if not exact:
        return sketched.select(*groups, "count", "mean", "std", "min",
                               *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))], "max")
    sketched = materialize(sketched, "value_bounds")
    # In a small group a rank more or less matters, so all of its values are ordered.
    few = F.col("count") <= 10 * accuracy
    bounds = sketched.select(*groups, F.col("min").alias("_min"), F.when(
        few, F.array(*[F.col(c) for _ in quartiles for c in ("min", "max")])).otherwise(F.col("_q")).alias("_q"))
    v, q = F.col(value), [F.col("_q")[i] for i in range(2 * len(quartiles))]
    between = v.between(q[0], q[1]) | v.between(q[2], q[3]) | v.between(q[4], q[5])
    # A pool sorts right after the bound below it.
    pool = F.when(v > q[5], q[5]).when(v > q[3], q[3]).when(v > q[1], q[1]).otherwise(F.col("_min"))
    counted = (long.join(bounds, groups)
               .select(*groups, F.when(between, v).otherwise(pool).alias("_at"), (~between).alias("_pooled"))
               .groupBy(*groups, "_at", "_pooled").agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_totals(counted, ["_at", "_pooled"], ["_n"], group_by=groups, totals=True)
    aggs, finals = quantile_parts("_value", quartiles)
    exact_quartiles = (ranked.withColumn("_value", F.when(~F.col("_pooled"), F.col("_at")))
                       .groupBy(*groups).agg(*aggs).select(*groups, *finals))
    return sketched.join(exact_quartiles, groups).select(
        *groups, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_counted(counted: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """The same columns from distinct (group, value) rows with their count ``_n``.

    The standard deviation sums squared distances from the group's mean, the
    numerically stable form.
    """
    groups = list(group_cols)
    v, n = F.col(value), F.col("_n")
    ranked = running_totals(counted.select(*groups, value, "_n", (v * n).alias("_sum")), [value], ["_n", "_sum"],
                            group_by=groups, totals=True)
    mean = F.col("total__sum") / F.col("total__n")
    aggs, quartiles = quantile_parts(value)
    return (ranked.groupBy(*groups)
            .agg(F.first("total__n").alias("count"), F.first(mean).alias("mean"), F.min(v).alias("min"),
                 F.max(v).alias("max"), F.sum(n * (v - mean) * (v - mean)).alias("_squares"), *aggs)
            .select(*groups, "count", "mean",
                    F.when(F.col("count") > 1, F.sqrt(F.col("_squares") / (F.col("count") - 1))).alias("std"),
                    "min", *quartiles, "max"))


def _every_column(df: DataFrame, columns: Iterable[str], described: DataFrame, zero: Sequence[str] = ("count",)) -> DataFrame:
    """Add a row for each column without any value: counts are 0, the rest NULL."""
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(described, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in zero else F.col(c)
                         for c in described.columns if c != "column_name"])


def describe_numeric(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """One row per numeric column: count, mean, std, min, q25, q50, q75, max."""
    return _every_column(df, columns, describe_values(melt_numbers(df, columns), ["column_name"]))


def melt_text(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long form ``keys..., column_name, value`` of text columns, NULL dropped."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(*keys, cells.alias("c"))
            .select(*keys, "c.column_name", "c.value")
            .where(F.col("value").isNotNull()))


def describe_text(long: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """count, unique, top (most frequent, smallest on a tie) and freq per group."""
    groups = list(group_cols)
    per_value = long.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy(*groups)
            .agg(F.sum("_n").alias("count"), F.count(F.lit(1)).alias("unique"), most_frequent(value).alias("_top"))
            .select(*groups, "count", "unique", F.col("_top.value").alias("top"), F.col("_top.n").alias("freq")))


def most_frequent(value: str) -> Column:
    """Aggregate over distinct values with their count ``_n``: the most frequent
    one, the smallest on a tie, as a struct (value, n)."""
    first = F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("value")))
    return F.struct(first["value"].alias("value"), (-first["n"]).alias("n"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per text column: count, unique, top, freq."""
    return _every_column(df, columns, describe_text(melt_text(df, columns), ["column_name"]), ("count", "unique"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles per column in a single pass.

    ``percentile_approx`` keeps a bounded sketch per column (relative rank
    error about 1/accuracy), so memory does not grow with the data.
    """
    long = melt_numbers(df, {c: F.col(c) for c in columns})
    return _every_column(df, columns, approx_quantiles_long(long, ["column_name"], accuracy))


def approx_quantiles_long(long: DataFrame, group_cols: Sequence[str],
                          accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy(*group_cols)
            .agg(F.count("value").alias("count"), q.alias("_q"))
            .select(*group_cols, "count", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an estimated distinct count of ``column`` per ``group`` (HyperLogLog++)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(column, rsd).alias("approx_entities"))
