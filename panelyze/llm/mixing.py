"""Mix a corpus to target weights by iterative proportional fitting.

Tokens are counted per (source, language, topic) cell.  The cells are raked
until their token shares match each dimension's target shares, and the factors
become sampling probabilities calibrated to a token budget.

Defined results: NULL values of a dimension are a value of their own; a
document's draw depends only on its id and the seed, so repeated rows share it;
texts without words carry no tokens and are drawn like the rest of their cell.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.session import materialize

DIMENSIONS = ("source", "lang", "topic")
_NONE = "\x00none"


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def text_form(text: Column, n_tokens: Column) -> Column:
    """A stand-in for a topic where documents carry none: the form of the text."""
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(20 * bars > n_tokens, "table").when(n_tokens < 100, "note")
            .when(n_tokens < 1000, "article").otherwise("long read"))


def tempered(shares: Mapping[str, float], power: float) -> dict[str, float]:
    """Shares flattened towards equal ones: each raised to ``power``, then normalised."""
    raised = {k: v ** power for k, v in shares.items() if v > 0}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def rake(tokens: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], rounds: int = 200,
         tolerance: float = 1e-9) -> np.ndarray:
    """Factors per cell such that weighted token shares meet every target.

    ``codes`` gives each cell's value index per dimension.  Where the targets
    contradict each other the last dimension is met exactly.
    """
    factors = np.ones(len(tokens))
    for _ in range(rounds):
        moved = 0.0
        for d, target in enumerate(targets):
            held = np.bincount(codes[:, d], tokens * factors, minlength=len(target))
            step = np.divide(target * held.sum(), held, out=np.ones(len(target)), where=held > 0)
            factors *= step[codes[:, d]]
            moved = max(moved, float(np.abs(step - 1).max(initial=0)))
        if moved < tolerance:
            break
    return factors


def calibrate(tokens: np.ndarray, factors: np.ndarray, keep_share: float) -> np.ndarray:
    """Probabilities min(1, scale * factor) whose expected tokens meet the budget."""
    budget, low, high = keep_share * tokens.sum(), 0.0, 1.0 / max(float(factors.min(initial=1.0)), 1e-12)
    for _ in range(100):
        scale = (low + high) / 2
        if (tokens * np.minimum(1, scale * factors)).sum() < budget:
            low = scale
        else:
            high = scale
    return np.minimum(1, high * factors)


def rake_table(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], power: float, keep_share: float,
               rounds: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """Like ``rake`` and ``calibrate``, for cells too many for one machine.

    Only the factors of each dimension's values are stored from step to step.
    """
    spark = cells.sparkSession
    wanted, factors = {}, {}
    for d in DIMENSIONS:
        key = f"_{d}"
        held = cells.groupBy(key).agg(F.sum("tokens").cast("double").alias("held"))
        if d in targets:
            given = spark.createDataFrame([(k, float(v)) for k, v in targets[d].items()], f"{key} string, share double")
            held = held.join(given, key, "left").fillna(0.0, ["share"])
        else:
            held = held.withColumn("share", F.when(F.col("held") > 0, F.pow("held", F.lit(power))).otherwise(0.0))
        held = materialize(held, "mix_targets")
        total, shares = held.agg(F.sum("held"), F.sum("share")).first()
        target = F.col("share") / F.lit(shares) if shares else F.col("held") / F.lit(max(total or 0, 1))
        wanted[d] = held.select(key, target.alias("target"))
        factors[d] = held.select(key, F.lit(1.0).alias(f"factor{key}"))

    def weighted() -> DataFrame:
        joined = cells
        for d in DIMENSIONS:
            joined = joined.join(factors[d], f"_{d}")
        product = F.col(f"factor_{DIMENSIONS[0]}")
        for d in DIMENSIONS[1:]:
            product = product * F.col(f"factor_{d}")
        return joined.select(*cells.columns, product.alias("factor"))

    for _ in range(rounds):
        moved = 0.0
        for d in DIMENSIONS:
            key = f"_{d}"
            held = materialize(weighted().groupBy(key).agg(F.sum(F.col("tokens") * F.col("factor")).alias("held"))
                               .join(wanted[d], key).join(factors[d], key), "mix_held")
            total = held.agg(F.sum("held")).first()[0] or 0.0
            step = F.when(F.col("held") > 0, F.col("target") * F.lit(total) / F.col("held")).otherwise(1.0)
            moved = max(moved, held.agg(F.max(F.abs(step - 1))).first()[0] or 0.0)
            factors[d] = held.select(key, (F.col(f"factor{key}") * step).alias(f"factor{key}"))
        if moved < tolerance:
            break
    raked = materialize(weighted(), "mix_factors")
    budget = keep_share * float(raked.agg(F.sum("tokens")).first()[0] or 0)
    # Cells that reach probability 1 leave the rest of the budget to the others, until no more do.
    scale, n_full = 0.0, -1
    while True:
        full = F.col("factor") * F.lit(scale) >= 1
        n, held, free = raked.agg(F.count_if(full), F.sum(F.when(full, F.col("tokens"))),
                                  F.sum(F.when(~full, F.col("tokens") * F.col("factor")))).first()
        if n == n_full or not free:
            break
        n_full, scale = n, max(scale, (budget - (held or 0)) / free)
    chance = F.least(F.lit(1.0), F.col("factor") * F.lit(scale))
    return raked.select(*[f"_{d}" for d in DIMENSIONS], chance.alias("probability"),
                        F.when(chance > 0, F.col("factor") / chance).otherwise(0.0).alias("weight"))


def mix(documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
        keep_share: float = 0.8, power: float = 0.7, local_cells: int = 150_000, seed: int = 17) -> DataFrame:
    """Add n_tokens, topic (if absent), probability, weight and ``sampled``, in place of columns so named.

    ``targets`` maps a dimension to its values' token shares.  A dimension
    without targets aims at its own shares flattened by ``power``.  Every value
    is raked by itself: up to ``local_cells`` cells on the driver, more of them
    as a table.  ``weight`` is the raked factor over the probability: weighted
    totals of the sample estimate the target mix without bias.
    """
    # Columns of these names would clash with those that are added.
    documents = documents.drop("n_tokens", "probability", "weight", "sampled", *[f"_{d}" for d in DIMENSIONS])
    docs = documents.withColumn("n_tokens", count_words(F.col("text")))
    if "topic" not in documents.columns:
        docs = docs.withColumn("topic", text_form(F.coalesce(F.col("text"), F.lit("")), F.col("n_tokens")))
    names = [f"_{d}" for d in DIMENSIONS]
    keys = [F.coalesce(F.col(d).cast("string"), F.lit(_NONE)).alias(k) for d, k in zip(DIMENSIONS, names, strict=True)]
    counted = materialize(docs.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")), "mix_cells")
    if counted.count() > local_cells:
        weights = materialize(rake_table(counted, targets or {}, power, keep_share), "mix_weights")
    else:
        # At most local_cells rows, so the broadcast is bounded.
        weights = F.broadcast(_rake_cells(counted, targets or {}, power, keep_share))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53)))
    return (docs.select("*", *keys).join(weights, names, "left").drop(*names)
            .withColumn("sampled", F.coalesce(draw < F.col("probability"), F.lit(False))))


def _rake_cells(counted: DataFrame, targets: Mapping[str, Mapping[str, float]], power: float,
                keep_share: float) -> DataFrame:
    """Each cell's probability and weight, computed on the driver."""
    cells = sorted(counted.collect())
    table = []
    if cells:
        tokens = np.array([c["tokens"] for c in cells], float)
        codes, wanted = np.zeros((len(cells), len(DIMENSIONS)), int), []
        for i, d in enumerate(DIMENSIONS):
            place = {name: at for at, name in enumerate(sorted({c[i] for c in cells}))}
            codes[:, i] = [place[c[i]] for c in cells]
            held = np.bincount(codes[:, i], tokens, minlength=len(place)) / max(tokens.sum(), 1)
            given = targets.get(d)
            shares = given if given is not None else tempered(dict(zip(place, held, strict=True)), power)
            target = np.array([shares.get(n, 0.0) for n in place])
            wanted.append(target / target.sum() if target.sum() > 0 else held)
        factors = rake(tokens, codes, wanted)
        chances = calibrate(tokens, factors, keep_share)
        table = [(*c[:3], float(p), float(f / p) if p > 0 else 0.0)
                 for c, f, p in zip(cells, factors, chances, strict=True)]
    return counted.sparkSession.createDataFrame(
        table, "_source string, _lang string, _topic string, probability double, weight double")
