"""The nearest other rows of the same group, exactly.

Comparing all pairs grows with the square of a group.  Here each group's rows
are dealt into cells of similar size, cut along one feature after the other:

1.  The k-th nearest row of its own cell bounds how far a row's peers can be.
2.  The row visits only cells that reach into that distance, and takes the k
    nearest rows of each.
3.  The best k of these are its peers.

Features are measured in standard deviations of the group; one that does not
vary there is left out.  Rows equal in every feature share a cell, whatever
their number; they are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.session import materialize

_BLOCK = 256  # rows compared with a cell at once
_MOST_CUTS = 30  # slices per feature; keeps the table of cells below 27,000 rows a group


def _scaled(rows: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Add ``_s<i>``, the unit of each feature: infinite if it does not vary, so that it adds no distance."""
    units = [F.when(F.min(f) < F.max(f), F.stddev_samp(f)).otherwise(F.lit(math.inf)).alias(f"_s{i}")
             for i, f in enumerate(features)]
    # One row per group.
    return rows.join(F.broadcast(rows.groupBy(group).agg(*units)), group)


def _with_cells(rows: DataFrame, group: str, features: Sequence[str], cell_rows: int) -> DataFrame:
    """Add ``_cell``, found by cutting every slice of one feature into equal parts of the next."""
    largest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    cuts = min(_MOST_CUTS, math.ceil((largest / cell_rows) ** (1 / len(features))))
    rows = rows.withColumn("_cell", F.lit(0))
    if cuts < 2:
        return rows
    shares = [i / cuts for i in range(1, cuts)]
    for i, f in enumerate(features):
        bounds = rows.groupBy(group, "_cell").agg(F.percentile_approx(f, shares, 1000).alias("_bounds"))
        part = F.size(F.filter("_bounds", lambda b: b < F.col(f)))
        rows = (rows.join(F.broadcast(bounds), [group, "_cell"])
                .withColumn("_cell", F.col("_cell") * cuts + part).drop("_bounds"))
    return rows


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, key: str, features: list[str],
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, point position, squared distance) of each query's k nearest other
    points, nearest first.  ``points`` are sorted by key, which settles equal distances."""
    units = points[[f"_s{i}" for i in range(len(features))]].to_numpy()[0]
    ids, there, here = points[key].to_numpy(), points[features].to_numpy(float), queries[features].to_numpy(float)
    own = np.minimum(np.searchsorted(ids, queries[key].to_numpy()), len(ids) - 1)
    is_own = ids[own] == queries[key].to_numpy()
    found = []
    for start in range(0, len(here), _BLOCK):
        block = slice(start, start + _BLOCK)
        distance = np.zeros((len(here[block]), len(ids)))
        for i, unit in enumerate(units):
            distance += ((here[block, i, None] - there[None, :, i]) / unit) ** 2
        mine = np.flatnonzero(is_own[block])
        distance[mine, own[block][mine]] = np.inf
        limit = np.partition(distance, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(distance), np.inf)
        q, p = np.nonzero((distance <= limit[:, None]) & np.isfinite(distance))
        d = distance[q, p]
        order = np.lexsort((d, q))  # stable: equal distances stay in the order of keys
        q, p, d = q[order], p[order], d[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < k] + start, p[rank < k], d[rank < k]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _gap(features: Sequence[str]) -> Column:
    """Squared distance from a row to the nearest corner, edge or side of a cell's box."""
    parts = [F.greatest(F.col(f"_low{i}") - F.col(f), F.col(f) - F.col(f"_high{i}"), F.lit(0.0)) / F.col(f"_s{i}")
             for i, f in enumerate(features)]
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def nearest_peers(rows: DataFrame, group: str, key: str, features: Sequence[str], value: str,
                  k: int = 10, cell_rows: int = 1000) -> DataFrame:
    """The ``k`` nearest other rows of each row's group: group, key, ``peer`` (its key) and the peer's ``value``.

    ``key`` is text and unique in a group; features are numbers without gaps.
    At equal distance the smaller key comes first.  A group of up to k rows
    gives each row all others; a row that is alone gives none.
    """
    features = list(features)
    rows = materialize(rows.select(group, key, value, *[F.col(f).cast("double").alias(f) for f in features]), "peer_rows")
    points = materialize(_with_cells(_scaled(rows, group, features), group, features, cell_rows), "peer_cells")
    reach_schema = T.StructType([*points.schema.fields, T.StructField("_reach", T.DoubleType())])
    found_schema = T.StructType([points.schema[group], points.schema[key], T.StructField("peer", T.StringType()),
                                 points.schema[value], T.StructField("_distance", T.DoubleType())])

    def reach(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(key, ignore_index=True)
        q, _, d = _nearest(cell, cell, key, features, k)
        last = np.full(len(cell), np.inf)
        full = np.bincount(q, minlength=len(cell)) == k
        furthest = np.zeros(len(cell))
        np.maximum.at(furthest, q, d)
        last[full] = furthest[full]
        return cell.assign(_reach=last)

    def visit(visitors: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty or cell.empty:
            return pd.DataFrame(columns=[group, key, "peer", value, "_distance"])
        cell = cell.sort_values(key, ignore_index=True)
        q, p, d = _nearest(visitors, cell, key, features, k)
        return pd.DataFrame({group: visitors[group].to_numpy()[q], key: visitors[key].to_numpy()[q],
                             "peer": cell[key].to_numpy()[p], value: cell[value].to_numpy()[p], "_distance": d})

    reaching = points.groupBy(group, "_cell").applyInPandas(reach, reach_schema)
    boxes = points.groupBy(group, F.col("_cell").alias("_visited")).agg(
        *[F.min(f).alias(f"_low{i}") for i, f in enumerate(features)],
        *[F.max(f).alias(f"_high{i}") for i, f in enumerate(features)])
    # Rounding must not hide a cell that lies exactly at the limit.
    visitors = (reaching.join(F.broadcast(boxes), group)
                .where(_gap(features) <= F.col("_reach") * (1 + 1e-9))
                .select(group, key, *features, "_visited"))
    candidates = visitors.groupBy(group, "_visited").cogroup(points.groupBy(group, "_cell")).applyInPandas(
        visit, found_schema)
    best = Window.partitionBy(group, key).orderBy("_distance", "peer")
    return (candidates.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
            .select(group, key, "peer", value))
