"""Scoring each group with a logistic regression that never saw it.

Every group has its own model, fitted to the rows of all other groups.  The
models are fitted together: one pass over the rows gives the gradient and
curvature of all of them, and a few Newton steps reach the optimum.  So the
number of passes does not grow with the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.session import materialize

_ROWS = 10_000  # rows taken into one step of the sums


def _sums(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Per model: number of rows, log-likelihood, gradient and curvature over the other groups' rows."""
    models, width = weights.shape
    left, right = np.triu_indices(width)
    names = [f"s{i}" for i in range(2 + width + len(left))]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((models, len(names)))
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.iloc[start:start + _ROWS]
                x = np.column_stack([np.ones(len(part)), np.array(part["_x"].tolist(), float)])
                y, own = part["_y"].to_numpy()[:, None], part["_group"].to_numpy()
                score = x @ weights.T
                p = 0.5 + 0.5 * np.tanh(score / 2)
                seen = np.ones_like(score)
                seen[np.arange(len(part)), own] = 0.0
                total[:, 0] += seen.sum(axis=0)
                total[:, 1] += (seen * (y * score - np.logaddexp(0.0, score))).sum(axis=0)
                total[:, 2:2 + width] += (seen * (y - p)).T @ x
                total[:, 2 + width:] += (seen * p * (1 - p)).T @ (x[:, left] * x[:, right])
        yield pd.DataFrame(total, columns=names).assign(model=np.arange(models))

    partial = rows.mapInPandas(add, ", ".join(f"{n} double" for n in names) + ", model long")
    # One row per model, whatever the number of tasks.
    summed = partial.groupBy("model").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    out = np.zeros((models, len(names)))
    out[summed["model"].to_numpy()] = summed[names].to_numpy()
    return out


def _fit(rows: DataFrame, models: int, width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """(weights, number of training rows) per model, by Newton steps that are halved when they overshoot."""
    left, right = np.triu_indices(width)
    best, reached = np.zeros((models, width)), np.full(models, -np.inf)
    tried, settled = best.copy(), np.zeros(models, bool)
    for _ in range(steps):
        sums = _sums(rows, tried)
        for m in np.flatnonzero(~settled):
            if sums[m, 1] < reached[m] - 1e-9 * abs(reached[m]):
                tried[m] = (best[m] + tried[m]) / 2
                continue
            best[m], reached[m] = tried[m], sums[m, 1]
            curvature = np.zeros((width, width))
            curvature[left, right] = curvature[right, left] = sums[m, 2 + width:]
            step = np.linalg.lstsq(curvature, sums[m, 2:2 + width], rcond=1e-12)[0]
            settled[m] = np.abs(step).max() < 1e-7
            tried[m] = best[m] + step
        if settled.all():
            break
    return best, sums[:, 0]


def score_unseen_groups(rows: DataFrame, group: str, features: Sequence[str], label: str = "label",
                        steps: int = 50) -> DataFrame:
    """Add ``probability``: that ``label`` is 1.0, by the model of all other groups.

    Groups are few (states, not counties): their names and weights fit on the
    driver.  It is NULL if no other group has rows.  Where no finite optimum
    exists, for example with one label only, the fit ends after ``steps``.
    Labels and features must be present.
    """
    # Features of similar size keep the steps stable; the optimum does not depend on it.
    scale = rows.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(f).alias(f"d{i}") for i, f in enumerate(features)]).first()
    groups = [r[0] for r in rows.select(group).distinct().orderBy(group).collect()]
    if not groups:
        return rows.withColumn("probability", F.lit(None).cast("double"))
    scaled = F.array(*[(F.col(f) - scale[f"m{i}"]) / (scale[f"d{i}"] or 1.0) for i, f in enumerate(features)])
    numbers = rows.sparkSession.createDataFrame(list(enumerate(groups)), f"_group int, `{group}` string")
    stored = materialize(rows.join(F.broadcast(numbers), group).withColumn("_x", scaled), "unseen_groups")
    weights, seen = _fit(stored.select("_group", "_x", F.col(label).alias("_y")), len(groups), len(features) + 1, steps)
    models = rows.sparkSession.createDataFrame(
        [(m, [float(w) for w in weights[m]] if seen[m] else None) for m in range(len(groups))],
        "_group int, _weights array<double>")
    score = F.col("_weights")[0]
    for i in range(len(features)):
        score = score + F.col("_weights")[i + 1] * F.col("_x")[i]
    # A logistic model is never certain: what rounds to 0 or 1 becomes the next number between them.
    probability = F.greatest(F.least(1 / (1 + F.exp(-score)), F.lit(1 - 2.0 ** -53)), F.lit(2.0 ** -1022))
    return stored.join(F.broadcast(models), "_group").select(
        *rows.columns, F.when(F.col("_weights").isNotNull(), probability).alias("probability"))
