"""Evaluation of scored rows: confusion matrix, class-1 metrics, ROC and AUC.

Inputs are DataFrames with a 0.0/1.0 ``label``, a 0.0/1.0 ``prediction`` and a
numeric ``score``.  Everything is an aggregate or a distributed running total,
so nothing here collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.operators.ordering import running_totals
from panelyze.session import materialize


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn, with cells addressed by value."""
    lab, pred = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((pred == 1.0) & (lab == 1.0)).alias("tp"),
        F.count_if((pred == 1.0) & (lab == 0.0)).alias("fp"),
        F.count_if((pred == 0.0) & (lab == 1.0)).alias("fn"),
        F.count_if((pred == 0.0) & (lab == 0.0)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Always two rows (label 0.0 and 1.0) with pred_0 and pred_1 counts; empty cells are 0."""
    c = confusion_counts(df, label, prediction)
    rows = F.explode(F.array(
        F.struct(F.lit(0.0).alias("label"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
        F.struct(F.lit(1.0).alias("label"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")),
    ))
    return c.select(rows.alias("r")).select("r.*")


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: counts plus accuracy, precision, recall and F1 of class 1.

    A ratio with a zero denominator (or a NULL input) is NULL.
    """
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    out = c.select(
        "tp", "fp", "fn", "tn",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when(p + r != 0, 2 * p * r / (p + r)))


def score_counts(df: DataFrame, label: str = "label", score: str = "score",
                 group_by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct non-NULL score: positives and negatives holding it."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*group_by, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1.0).alias("n_pos"),
                 F.count_if(F.col(label) == 0.0).alias("n_neg")))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False- and true-positive rates at every distinct score threshold.

    A row for threshold s counts the rows with score >= s.  A start row with a
    NULL threshold and rates 0 comes first; rates are NULL when there are no
    negatives (or no positives).
    """
    counts = score_counts(df, label, score)
    cum = materialize(running_totals(counts, ["score"], ["n_pos", "n_neg"], descending=True), "roc_points")
    # Class totals are the last running totals; scalar subqueries need no join.
    n_pos, n_neg = (cum.agg(F.coalesce(F.max(f"cum_{c}"), F.lit(0))).scalar() for c in ("n_pos", "n_neg"))
    curve = cum.select(
        F.col("score").cast("double").alias("threshold"),
        _ratio(F.col("cum_n_neg"), n_neg).alias("fpr"),
        _ratio(F.col("cum_n_pos"), n_pos).alias("tpr"))
    start = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(n_neg > 0, F.lit(0.0)).alias("fpr"),
        F.when(n_pos > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(curve)


def auc_from_counts(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """AUC (ties counting one half) from per-score counts ``score, n_pos, n_neg``.

    auc = sum over scores s of neg(s) * (pos above s + pos(s) / 2) / (P * N),
    which needs only a running count of positives in descending score order.
    One row (per group): auc, n_pos, n_neg; auc is NULL without positives or
    negatives.
    """
    groups = list(group_by)
    cum = running_totals(counts, ["score"], ["n_pos"], group_by=groups, descending=True)
    part = cum.select(
        *groups,
        (F.col("n_neg").cast("double")
         * ((F.col("cum_n_pos") - F.col("n_pos")).cast("double") + F.col("n_pos") / 2.0)).alias("_w"),
        "n_pos", "n_neg")
    agg = (part.groupBy(*groups) if groups else part).agg(
        F.sum("_w").alias("_w"),
        F.coalesce(F.sum("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"))
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(*groups, F.when(den > 0, F.col("_w") / den).alias("auc"), "n_pos", "n_neg")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score",
            group_by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve of the rows with a score, ties counting
    one half; one row, or one row per group."""
    return auc_from_counts(score_counts(df, label, score, group_by), group_by)


def label_transitions(df: DataFrame, period: str = "period", label: str = "label",
                      previous: str = "prediction") -> DataFrame:
    """Per period, the 2x2 counts of previous label against current label."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("from_label"), F.lit(b).alias("to_label"))
        for a in (0.0, 1.0) for b in (0.0, 1.0)]))
    counts = df.groupBy(period).agg(*[
        F.count_if((F.col(previous) == a) & (F.col(label) == b)).alias(f"_{int(a)}{int(b)}")
        for a in (0.0, 1.0) for b in (0.0, 1.0)])
    cell = (F.when((F.col("p.from_label") == 0.0) & (F.col("p.to_label") == 0.0), F.col("_00"))
            .when((F.col("p.from_label") == 0.0) & (F.col("p.to_label") == 1.0), F.col("_01"))
            .when((F.col("p.from_label") == 1.0) & (F.col("p.to_label") == 0.0), F.col("_10"))
            .otherwise(F.col("_11")))
    return (counts.select(period, "_00", "_01", "_10", "_11", pairs.alias("p"))
            .select(period, "p.from_label", "p.to_label", cell.alias("n_rows")))


def roc_auc_binned(df: DataFrame, label: str = "label", score: str = "score",
                   max_thresholds: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """Area under a ROC curve through at most ``max_thresholds`` thresholds.

    The thresholds are approximate quantiles of the scores (one pass; at most
    ``max_thresholds`` numbers reach the driver).  Each row is placed in its
    bin by binary search, rows in one bin count as tied, and the area is taken
    over the bins.  n_pos and n_neg are exact.
    """
    from pyspark.ml.feature import Bucketizer

    scored = df.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).alias("label"))
    probs = [i / max_thresholds for i in range(1, max_thresholds)]
    cuts = sorted(set(scored.approxQuantile("_score", probs, relative_error)))
    # Bucketizer needs at least one inner split; without scores any will do.
    splits = [float("-inf")] + (cuts or [0.0]) + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="score",
                        handleInvalid="keep").transform(scored)
    return auc_from_counts(score_counts(binned, "label", "score"))
