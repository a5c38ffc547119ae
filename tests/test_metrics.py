"""Confusion counts, metrics, ROC and AUC against brute-force versions."""

from __future__ import annotations

import random

import pytest

from panelyze.operators import metrics


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1.0 and s is not None]
    neg = [s for lab, s in rows if lab == 0.0 and s is not None]
    if not pos or not neg:
        return None
    w = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return w / (len(pos) * len(neg))


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label double, score double")


def test_metrics_address_cells_by_value(spark):
    rows = ([(1.0, 1.0)] * 66 + [(0.0, 1.0)] * 4 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 59)
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = metrics.classification_metrics(df).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (66, 4, 2, 59)
    assert m["accuracy"] == pytest.approx(125 / 131)
    assert m["precision"] == pytest.approx(66 / 70)
    assert m["recall"] == pytest.approx(66 / 68)
    assert m["f1"] == pytest.approx(132 / 138)
    cm = {r["label"]: (r["pred_0"], r["pred_1"]) for r in metrics.confusion_matrix(df).collect()}
    assert cm == {0.0: (59, 4), 1.0: (2, 66)}


def test_one_predicted_class(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = metrics.classification_metrics(df).first()
    assert m["precision"] is None and m["f1"] is None and m["recall"] == 0.0
    cm = {r["label"]: (r["pred_0"], r["pred_1"]) for r in metrics.confusion_matrix(df).collect()}
    assert cm == {0.0: (1, 0), 1.0: (1, 0)}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_auc_matches_pairwise_count(spark, seed):
    rng = random.Random(seed)
    rows = [(float(rng.random() < 0.4), float(rng.randint(0, 20)) if rng.random() > 0.05 else None)
            for _ in range(300)]
    got = metrics.roc_auc(_scored(spark, rows)).first()
    assert got["auc"] == pytest.approx(_brute_auc(rows))
    assert got["n_pos"] == sum(1 for lab, s in rows if lab == 1.0 and s is not None)
    binned = metrics.roc_auc_binned(_scored(spark, rows)).first()
    assert abs(binned["auc"] - _brute_auc(rows)) <= 0.01


def test_auc_undefined_for_one_class(spark):
    got = metrics.roc_auc(_scored(spark, [(1.0, 0.3), (1.0, 0.5)])).first()
    assert got["auc"] is None and got["n_neg"] == 0


def test_roc_curve_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.5), float(rng.randint(0, 30))) for _ in range(200)]
    curve = metrics.roc_curve(_scored(spark, rows)).collect()
    P = sum(1 for lab, _ in rows if lab == 1.0)
    N = len(rows) - P
    start = [r for r in curve if r["threshold"] is None]
    assert [(r["fpr"], r["tpr"]) for r in start] == [(0.0, 0.0)]
    points = {r["threshold"]: (r["fpr"], r["tpr"]) for r in curve if r["threshold"] is not None}
    assert set(points) == {s for _, s in rows}
    for t, (fpr, tpr) in points.items():
        assert fpr == pytest.approx(sum(1 for lab, s in rows if lab == 0.0 and s >= t) / N)
        assert tpr == pytest.approx(sum(1 for lab, s in rows if lab == 1.0 and s >= t) / P)
    assert points[min(points)] == (1.0, 1.0)


def test_grouped_auc_matches_pairwise_count_per_group(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.random() < 0.5), float(rng.randint(0, 9))) for g in (2011, 2012, 2013)
            for _ in range(rng.randint(20, 80))]
    df = spark.createDataFrame(rows, "year int, label double, score double")
    got = {r["year"]: r["auc"] for r in metrics.roc_auc(df, group_by=["year"]).collect()}
    for g in (2011, 2012, 2013):
        assert got[g] == pytest.approx(_brute_auc([(lab, s) for y, lab, s in rows if y == g]))


def test_label_transitions_always_four_cells_per_period(spark):
    rows = [(2012, 1.0, 1.0), (2012, 1.0, 0.0), (2012, 1.0, 1.0), (2013, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "period int, label double, prediction double")
    got = {(r["period"], r["from_label"], r["to_label"]): r["n_rows"]
           for r in metrics.label_transitions(df).collect()}
    assert len(got) == 8
    assert got[(2012, 1.0, 1.0)] == 2 and got[(2012, 0.0, 1.0)] == 1 and got[(2013, 0.0, 0.0)] == 1
    assert got[(2013, 1.0, 1.0)] == 0
