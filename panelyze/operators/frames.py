"""Small table operations used while shaping panels and reports.

Each takes a DataFrame first and returns a DataFrame, so they chain with
``df.transform(...)``.  They are plain projections, renames, filters and
sorts that Catalyst folds into the surrounding plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import is_missing_number

_FLOATING = (T.DoubleType, T.FloatType)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def prefix_periods(df: DataFrame, prefix: str, periods: Iterable[int | str]) -> DataFrame:
    """Rename period columns ('2011') to '<prefix>_2011'; other columns keep their names."""
    mapping = {str(p): f"{prefix}_{p}" for p in periods if str(p) in df.columns}
    return df.withColumnsRenamed(mapping)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def move_first(df: DataFrame, front: Sequence[str]) -> DataFrame:
    """Move ``front`` columns to the front; the others keep their order."""
    rest = [c for c in df.columns if c not in front]
    return df.select(*front, *rest)


def _missing(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, _FLOATING):
        return is_missing_number(F.col(name))
    return F.col(name).isNull()


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing cell (NULL, or NaN in floating columns)."""
    cols = list(subset or df.columns)
    cond = reduce(lambda a, b: a | b, [_missing(df, c) for c in cols], F.lit(False))
    return df.where(~cond)


def period_slice(df: DataFrame, periods: Iterable[int], period: str = "period") -> DataFrame:
    """Keep the rows of the given periods."""
    return df.where(F.col(period).isin(*list(periods)))


def sort_by_period(df: DataFrame, period: str = "period") -> DataFrame:
    """Sort by period ascending, missing periods last."""
    return df.orderBy(F.col(period).asc_nulls_last())


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, planned as a single
    TakeOrderedAndProject: each task keeps only n rows)."""
    return df.orderBy(*order_by).limit(n)


def cast_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double; text that is not a number becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns})


def fill_missing(df: DataFrame, value: float = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing numbers (NULL and NaN) with ``value``."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and (columns is None or f.name in columns)]
    out = df.fillna(value, subset=numeric) if numeric else df
    floating = [c for c in numeric if isinstance(df.schema[c].dataType, _FLOATING)]
    return out.withColumns({c: F.nanvl(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in floating})


def merge_metrics(tables: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Inner-join metric tables on a key; NULL keys never match, repeated keys multiply."""
    return reduce(lambda a, b: a.join(b, on, "inner"), tables)
