"""Exact inner-product search with a cover tree over queries and one over data.

Rows are cut into blocks of bounded size.  For each pair of a query block and a
data block a task builds a tree over either side and walks both together.  Two
nodes are skipped when even their best possible inner product, bounded by the
nodes' centres and covering radii, is below the worst kth score of every query
in the query node.  The blocks' results are merged per query.

The queries are a stated set that is compared with all rows, so the work is
their product; the trees only save part of it.  Defined results: vectors that
are NULL or hold a NULL, NaN or infinite component take no part; shorter
vectors count as padded with zeros; ties go to the smaller id; rows with the
query's own id are not its neighbours.  Scores must fit 64 bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.session import materialize

_LEAF = 128
_BASE = 1.5  # radii shrink by this factor from level to level


def quantise(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; NULL if any component is not a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    return F.when(~F.coalesce(bad, F.lit(True)), whole)


@dataclass
class Node:
    """Rows within ``radius`` of ``centre``; children cover them at a smaller radius."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Each level picks rows as centres, greedily, until all are covered at its radius.

    A node stays a leaf when it is small or when its rows do not gather around
    a few centres.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(axis=0)
    distances = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(distances.max(initial=0)))
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    reach, left, groups = node.radius / _BASE, np.arange(len(rows)), []
    while len(left):
        if len(groups) == 32:
            return node
        gaps = np.linalg.norm(own[left] - own[left[0]], axis=1)
        groups.append(left[gaps <= reach])
        left = left[gaps > reach]
    if len(groups) > 1:
        node.children = [cover_tree(points, rows[g]) for g in groups]
    return node


class DualSearch:
    """The k best data rows of each query, by a walk over both trees."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        # Beyond 2^53, sums of products are exact as 64-bit whole numbers only.
        self.none: float = -np.inf
        if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(queries.shape[1], 1) >= 2 ** 53:
            self.queries, self.data, self.none = queries.astype(np.int64), data.astype(np.int64), np.iinfo(np.int64).min
        self.best = np.full((len(queries), k), self.none, self.queries.dtype)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.walk(cover_tree(queries), [cover_tree(data)])

    def bound(self, q: Node, d: Node) -> float:
        return float(q.centre @ d.centre) + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius

    def walk(self, q: Node, nodes: list[Node]) -> None:
        ranked = sorted(((self.bound(q, d), i) for i, d in enumerate(nodes)), reverse=True)
        if q.children:
            for child in q.children:
                self.walk(child, nodes)
            return
        for bound, i in ranked:
            # The slack covers rounding in the bound; scores themselves are exact.
            if bound + 1e-6 * (abs(bound) + 1) < self.best[q.rows, 0].min():
                break
            if nodes[i].children:
                self.walk(q, nodes[i].children)
            else:
                self.compare(q.rows, nodes[i].rows)

    def compare(self, q: np.ndarray, d: np.ndarray) -> None:
        scores = self.queries[q] @ self.data[d].T
        scores[self.query_ids[q][:, None] == self.data_ids[d][None, :]] = self.none
        both = np.hstack([self.best[q], scores])
        if both.shape[1] > self.k:
            both = np.partition(both, both.shape[1] - self.k, axis=1)[:, -self.k:]
        both.sort(axis=1)
        self.best[q] = both
        i, j = np.nonzero((scores >= both[:, :1]) & (scores > self.none))
        self.found.append((q[i], d[j], scores[i, j]))

    def result(self) -> pd.DataFrame:
        q, d, s = (np.concatenate(x) for x in zip(*self.found, strict=True))
        order = np.lexsort((self.data_ids[d], -s, q))
        q, d, s = q[order], d[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = place < self.k
        return pd.DataFrame({"query_id": self.query_ids[q[kept]], "vec_id": self.data_ids[d[kept]],
                             "score": s[kept].astype(np.int64)})


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def search_blocks(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or data.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    width = max(max(map(len, queries["v"])), max(map(len, data["v"])))
    q, d = _matrix(queries["v"], width), _matrix(data["v"], width)
    return DualSearch(q, queries["id"].to_numpy(), d, data["id"].to_numpy(), k).result()


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score) over ``vectors`` (vec_id, vector of whole numbers).

    ``is_query`` marks the rows used as queries; every row is a candidate.
    """
    rows = materialize(vectors.where("vector IS NOT NULL AND vec_id IS NOT NULL")
                       .select(F.col("vec_id").cast("long").alias("id"), F.col("vector").alias("v"),
                               is_query.alias("q")), "topk_vectors")
    n, n_queries = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("q").cast("long")), F.lit(0))).first()
    n_data, n_query = max(1, math.ceil(n / block_rows)), max(1, math.ceil(n_queries / block_rows))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    # Each side goes once to every block of the other side: the stated query set against all rows.
    data = rows.select("id", "v", block(n_data).alias("d"), F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))).alias("g"))
    queries = rows.where("q").select("id", "v", block(n_query).alias("g"),
                                     F.explode(F.sequence(F.lit(0), F.lit(n_data - 1))).alias("d"))
    found = (queries.groupBy("g", "d").cogroup(data.groupBy("g", "d"))
             .applyInPandas(lambda a, b: search_blocks(a, b, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
