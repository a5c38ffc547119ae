"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.session import materialize


def spanning_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Marks edges that connect what earlier ones have not (a few edges per node are enough)."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = list(range(len(nodes)))
    kept = np.zeros(len(a), bool)
    for i, (x, y) in enumerate(zip(codes[:len(a)].tolist(), codes[len(a):].tolist(), strict=True)):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        while root[y] != y:
            root[y] = root[root[y]]
            y = root[y]
        if x != y:
            root[max(x, y)] = min(x, y)
            kept[i] = True
    return kept


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, or only larger ones."""
    ends = edges.selectExpr("stack(2, a, 0L, b, 1L) AS (node, below)")
    return (ends.groupBy("node").agg(F.sum("below").alias("n"), F.min("below").alias("least"))
            .where("n > 1 OR (n = 1 AND least = 0)").isEmpty())


def connect(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the smallest node names its component.

    Stars are built in turn around each node's smallest neighbour, over its
    larger and then over its smaller neighbours, until only stars are left.
    Each round is stored, so a lost executor repeats one round at most.
    """
    edges = materialize(edges.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "edges")
    while not _only_stars(edges):
        both = edges.unionAll(edges.selectExpr("b AS a", "a AS b"))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "smallest")
        larger = materialize(both.where("b > a").join(least, "a").selectExpr("m AS a", "b").where("a <> b").distinct(), "edges")
        # Now every node's smaller neighbours, and itself, join their smallest one.
        least = materialize(larger.groupBy("b").agg(F.min("a").alias("m")), "smallest")
        smaller = larger.join(least, "b").selectExpr("m AS a", "a AS b").unionAll(least.selectExpr("m AS a", "b"))
        edges = materialize(smaller.where("a <> b").distinct(), "edges")
    return edges.selectExpr("b AS node", "a AS component").unionAll(
        edges.select("a").distinct().selectExpr("a AS node", "a AS component"))
