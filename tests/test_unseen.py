"""Models of all other groups, against one separate fit per group."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from panelyze.operators.unseen import score_unseen_groups

SCHEMA = "id int, state string, a double, b double, label double"


def _rows(n=600):
    rng = random.Random(3)
    out = []
    for i in range(n):
        a, b = 1000 * rng.paretovariate(1.5), rng.gauss(40, 5)
        out.append((i, f"s{i % 4 if i % 3 else 0}", a, b, float(rng.random() < (0.7 if b > 41 else 0.3))))
    return out


def test_scores_equal_separate_fits(spark):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    got = {r["id"]: r["probability"] for r in score_unseen_groups(rows, "state", ["a", "b"]).collect()}
    assert len(got) == 600
    features = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).cache()
    for state in ("s0", "s1", "s2", "s3"):
        model = LogisticRegression(tol=1e-10, maxIter=500).fit(features.where(F.col("state") != state))
        scored = model.transform(features.where(F.col("state") == state))
        for r in scored.select("id", vector_to_array("probability")[1].alias("p")).collect():
            assert got[r["id"]] == pytest.approx(r["p"], abs=1e-4)


def test_single_state_has_no_score(spark):
    rows = spark.createDataFrame([(1, "s", 1.0, 2.0, 1.0), (2, "s", 2.0, 2.0, 0.0)], SCHEMA)
    assert [r["probability"] for r in score_unseen_groups(rows, "state", ["a", "b"]).collect()] == [None, None]


def test_one_label_constant_feature_and_no_rows(spark):
    rows = spark.createDataFrame([(i, f"s{i % 2}", float(i), 5.0, 1.0) for i in range(8)], SCHEMA)
    scored = score_unseen_groups(rows, "state", ["a", "b"], steps=8).collect()
    assert len(scored) == 8 and all(0 <= r["probability"] <= 1 for r in scored)
    assert score_unseen_groups(rows.limit(0), "state", ["a", "b"]).count() == 0
