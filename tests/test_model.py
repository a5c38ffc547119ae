"""Model invariants: splits, folds, features, predictions and tuning."""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from panelyze.operators import modeling
from panelyze.plans import model
from panelyze.sources.tables import PANEL, PANEL_UPLOADS


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_index_matches_pipeline(spark, tables):
    idx = {r["entity"]: r["entity_index"] for r in model.index_entities(spark, tables).collect()}
    feats = model.feature_table(spark, tables).select("entity", "entity_index", "n_entities").distinct().collect()
    assert all(idx[r["entity"]] == r["entity_index"] for r in feats)
    assert sorted(idx.values()) == list(range(len(idx))) == list(range(feats[0]["n_entities"]))
    counts = sorted(((-n, e) for e, n in
                     ((r["entity"], r["n_rows"]) for r in model.index_entities(spark, tables).collect())))
    assert [idx[e] for _, e in counts] == list(range(len(idx)))


def test_hash_split_is_by_key_and_near_70_30(spark, tables):
    rows = model.hash_split(spark, tables).collect()
    sides = {}
    for r in rows:
        sides.setdefault((r["entity"], r["year"]), set()).add(r["split"])
        assert (r["split"] == "train") == (r["bucket"] < 70)
    assert all(len(s) == 1 for s in sides.values())
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.6 < share < 0.8


def test_folds_are_disjoint_and_cover_training_rows(spark, tables):
    prep = model.prepared(spark, tables)
    per_fold = prep.train.groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in per_fold) == [0, 1, 2]
    assert sum(r["count"] for r in per_fold) == prep.train.count()


def test_predictions_follow_the_fitted_model(spark, tables):
    prep = model.prepared(spark, tables)
    fitted = modeling.fit(prep.train)
    w = fitted.coefficients.toArray()
    b = fitted.intercept
    scored = modeling.with_probability(fitted.transform(prep.test)) \
        .select(vector_to_array("features").alias("x"), "probability_1", "prediction").collect()
    assert len(scored) == prep.test.count()
    for r in scored[:50]:
        margin = sum(wi * xi for wi, xi in zip(w, r["x"])) + b
        expected = 1 / (1 + math.exp(-margin)) if margin >= 0 else math.exp(margin) / (1 + math.exp(margin))
        assert r["probability_1"] == pytest.approx(expected, abs=1e-9)
        assert (r["prediction"] == 1.0) == (r["probability_1"] > 0.5)


def test_coefficients_have_one_row_per_feature(spark, tables):
    coefs = model.fit_logistic(spark, tables).collect()
    n = model.feature_table(spark, tables).first()["n_entities"]
    assert len(coefs) == n + 4
    assert sorted(r["feature_index"] for r in coefs) == list(range(-1, n + 3))
    names = {r["feature_index"]: r["feature_name"] for r in coefs}
    assert [names[n], names[n + 1], names[n + 2], names[-1]] == ["population", "income", "age", "intercept"]


def test_evaluation_laws(spark, tables):
    r = model.train_evaluate_model(spark, tables).first()
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
    test_pos = model.prepared(spark, tables).test.where(F.col("label") == 1.0).count()
    assert r["tp"] + r["fn"] == test_pos
    assert 0.0 <= r["test_auc"] <= 1.0


def test_tuning_picks_first_best(spark, tables):
    grid = model.grid_search(spark, tables).collect()
    assert len(grid) == 12 and all(0.0 <= g["avg_auc"] <= 1.0 for g in grid)
    assert [(g["reg_param"], g["elastic_net_param"]) for g in grid] == \
        [(r, e) for r in modeling.REG_PARAMS for e in modeling.ELASTIC_NET_PARAMS]
    best = model.best_model(spark, tables).first()
    top = max(g["avg_auc"] for g in grid)
    first = next(g for g in grid if g["avg_auc"] == top)
    assert (best["reg_param"], best["elastic_net_param"], best["avg_auc"]) == \
        (first["reg_param"], first["elastic_net_param"], top)
    tuned = model.tune_model(spark, tables).collect()
    assert sum(t["is_best"] for t in tuned) == 1
    curve = model.model_roc_curve(spark, tables).collect()
    ends = [(r["fpr"], r["tpr"]) for r in curve if r["threshold"] is not None]
    assert (1.0, 1.0) in ends
    n = model.feature_table(spark, tables).first()["n_entities"]
    assert len(model.named_coefficients(spark, tables).collect()) == n + 4


def test_cross_validation_is_repeatable(spark, tables):
    a = model.cross_validate(spark, tables).first()
    b = model.cross_validate(spark, tables).first()
    assert list(a["fold_aucs"]) == list(b["fold_aucs"]) and len(a["fold_aucs"]) == 3
    assert a["avg_auc"] == pytest.approx(sum(a["fold_aucs"]) / 3)


def test_random_split_is_disjoint_and_whole(spark, tables):
    rows = model.random_split(spark, tables).collect()
    # Every model row lands on exactly one side.
    assert len(rows) == model.model_rows(spark, tables).count()
    assert {r["split"] for r in rows} == {"train", "test"}
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.6 < share < 0.8


def test_chart_reports_hold_every_chart(spark, tables):
    charts = model.chart_reports(spark, tables)
    kinds = {r["chart"] for r in charts.select("chart").distinct().collect()}
    assert kinds == {"trend", "trend_change", "label_map", "gap_map", "roc", "coefficients", "confusion"}
    trend = {(r["x"], r["y"]) for r in charts.where("chart = 'trend'").collect()}
    from panelyze.plans import uploads
    assert trend == {(float(r["year"]), r["baseline"]) for r in uploads.report_trend(spark, tables).collect()}
    confusion = sum(r["y"] for r in charts.where("chart = 'confusion'").collect())
    assert confusion == model.prepared(spark, tables).test.count()


def test_auc_by_year_covers_test_years(spark, tables):
    by_year = {r["year"]: r for r in model.test_auc_by_year(spark, tables).collect()}
    test_years = {r["year"] for r in model.prepared(spark, tables).test.select("year").distinct().collect()}
    assert set(by_year) == test_years
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in by_year.values())
    assert sum(r["n_pos"] + r["n_neg"] for r in by_year.values()) == model.prepared(spark, tables).test.count()


def test_train_test_split_methods(spark):
    rows = spark.createDataFrame([(f"e{i % 40}", 2011 + i % 9, float(i % 2)) for i in range(720)],
                                 "entity string, year int, label double")
    train, test = modeling.train_test_split(rows, keys=("entity", "year"))
    assert train.count() + test.count() == 720
    assert train.join(test, ["entity", "year"], "left_semi").count() == 0   # a key never straddles
    again, _ = modeling.train_test_split(rows.repartition(7), keys=("entity", "year"))
    assert sorted(map(tuple, train.collect())) == sorted(map(tuple, again.collect()))
    r_train, r_test = modeling.train_test_split(rows, method="random")
    assert r_train.count() + r_test.count() == 720
    with pytest.raises(ValueError):
        modeling.train_test_split(rows)


def _uploads(spark, folder: str, rows: list[tuple]) -> None:
    """Store (year, entity, population, income, age, incidents) rows as one uploaded file."""
    full = [(i, *r, None, "uploads/a.csv") for i, r in enumerate(rows)]
    spark.createDataFrame(full, PANEL_UPLOADS).write.parquet(f"{folder}/panel_uploads.parquet")


def _panel(years: range) -> list[tuple]:
    draw = np.random.default_rng(4)
    return [(y, e, int(draw.integers(1_000, 9_000)), f"{draw.integers(20_000, 60_000)}.5", float(draw.integers(30, 50)),
             int(draw.integers(1, 90)) + 20 * (e == "b")) for y in years for e in ("a", "b", "", "a", "c")]


def test_later_years_match_a_plain_fit(spark, scratch_dir):
    _uploads(spark, scratch_dir, [*_panel(range(2012, 2021)), (2019, "new", 5_000, "40000", 40.0, 50), (2020, "new", 5_000, "40000", 40.0, 51)])
    path = f"{scratch_dir}/model"
    got = model.score_later_years(spark, scratch_dir, model_path=path).toPandas().sort_values("row_index")
    rows = model.model_rows(spark, scratch_dir).toPandas().sort_values("row_index")
    train, later = rows[rows.year <= 2018], rows[rows.year > 2018]

    def features(part):
        return np.column_stack([*[part.entity == e for e in ("a", "", "b", "c")], part.population, part.income, part.age]).astype(float)

    x, y = features(train), train.label.to_numpy()
    scale = x.std(axis=0, ddof=1)
    z = np.column_stack([x / scale, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    w = np.zeros(z.shape[1])
    for _ in range(50):  # Newton steps on mean log loss + half the squared coefficients
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(z) + penalty, z.T @ (p - y) / len(z) + penalty @ w)
    want = 1 / (1 + np.exp(-np.column_stack([features(later) / scale, np.ones(len(later))]) @ w))
    assert np.allclose(got.probability, want, atol=1e-6)
    assert ((got.probability > 0.5) == (got.prediction == 1.0)).all()
    assert (got.known_entity == (got.entity != "new")).all() and got.probability[got.entity == "new"].nunique() == 1

    # The saved model scores any selection of rows alike.
    one = modeling.score_saved(model.model_rows(spark, scratch_dir).where("row_index = 43"), "entity", path).first()
    assert one["probability"] == got.set_index("row_index").probability[43]


def test_later_years_without_earlier_ones(spark, scratch_dir):
    _uploads(spark, scratch_dir, _panel(range(2019, 2020)))
    assert {(r["known_entity"], r["probability"], r["prediction"]) for r in
            model.score_later_years(spark, scratch_dir).collect()} == {(False, None, None)}


def test_scored_rows_are_the_test_rows(spark, tables):
    scored = model.predict_test_rows(spark, tables).collect()
    split = model.hash_split(spark, tables).where("split = 'test'").select(*model.ROW_ID).collect()
    assert Counter(tuple(r)[:5] for r in scored) == Counter(tuple(r) for r in split)
    assert all(0 < r["probability"] < 1 and (r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in scored)


def test_training_auc_is_that_of_the_training_rows(spark, tables):
    r = model.training_auc(spark, tables).first()
    prep, cv_model, _ = model.tuned(spark, tables)
    rows = modeling.with_probability(cv_model.bestModel.transform(prep.train)).select("label", "probability_1").toPandas()
    ranks = rows.probability_1.rank()
    pos = rows.label == 1.0
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert r["n_train"] == len(rows) and r["train_auc"] == pytest.approx(auc, abs=1e-9)


@pytest.mark.parametrize("places", [1, 40])
def test_county_model_counts_every_test_row(spark, scratch_dir, places):
    """The first county's first year is a test row; alone, it has no training rows."""
    draw = np.random.default_rng(1)
    panel = [(f"geo/{i}", f"n{i}", 2011 + y, int(draw.integers(900, 9_000)), 1.5, 40.0, int(draw.integers(1, 90)), None)
             for i in range(5, 5 + places) for y in range(4 if places > 1 else 1)]
    spark.createDataFrame(panel, PANEL).write.parquet(f"{scratch_dir}/panel")
    r = model.train_county_model(spark, scratch_dir, f"{scratch_dir}/panel").first()
    assert r["n_train"] + r["n_test"] == len(panel)
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"] and (places > 1) == (r["n_train"] > 0)


def test_features_carry_no_names_and_point_at_their_category(spark, tables):
    """Names in the vectors' metadata would be sent with every task of a fit."""
    prep = model.prepared(spark, tables)
    assert not prep.features.schema["features"].metadata
    place = {c: i for i, c in enumerate(prep.categories)}
    n = len(place)
    rows = prep.features.collect()
    assert rows and all(list(r["features"].indices) == [place[r["entity"]], n, n + 1, n + 2]
                        and list(r["features"].values) == [1.0, r["population"], r["income"], r["age"]] for r in rows)
    names = {r["feature_index"]: r["feature_name"] for r in modeling.coefficient_table(prep, modeling.fit(prep.train, maxIter=1)).collect()}
    assert names == {-1: "intercept", n: "population", n + 1: "income", n + 2: "age", **{i: f"entity_{c}" for c, i in place.items()}}


def test_tuning_fits_each_problem_once_and_in_few_parts(spark, tables, monkeypatch):
    """Without regularisation both penalties are the same problem; every partition sends a gradient per iteration."""
    class Noted(Exception):
        pass

    def note(cv, train):
        raise Noted(len(cv.getEstimatorParamMaps()), train.rdd.getNumPartitions())

    monkeypatch.setattr(modeling.CrossValidator, "fit", note)
    prep = model.prepared(spark, tables)
    with pytest.raises(Noted) as noted:
        modeling.grid_search(replace(prep, train=prep.train.repartition(40)))
    assert noted.value.args == (11, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("penalty", [0.15, 5.0])
def test_l1_fits_leave_out_rare_categories_only(spark, penalty):
    """Category 0 has half of all rows and keeps its coefficient; 200 rare ones are never part of the fit."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(1200):
        place = 0 if i % 2 else 1 + i // 2 % 200
        number = float(draw.normal(10, 2))
        rows.append((Vectors.sparse(202, [place, 201], [1.0, number]), float(draw.random() < (0.9 if place == 0 else 0.2))))
    train = spark.createDataFrame(rows, ["features", "label"])
    estimator = modeling.grid()[1]
    narrow = estimator.fit(train, {estimator.regParam: penalty, estimator.elasticNetParam: 1.0})
    whole = modeling.logistic(regParam=penalty, elasticNetParam=1.0).fit(train)
    assert np.allclose(narrow.coefficients.toArray(), whole.coefficients.toArray(), atol=1e-4)
    assert narrow.intercept == pytest.approx(whole.intercept, abs=1e-4)
    assert (narrow.coefficients[0] != 0) == (penalty < 1)
    assert narrow.stages[-1].numFeatures <= 2


def test_chart_reports_build_the_features_once(spark, tables, monkeypatch):
    """The default and the tuned model share the stored features."""
    built, prepare = [], modeling.prepare
    monkeypatch.setattr(modeling, "prepare", lambda *args: built.append(args) or prepare(*args))
    model.chart_reports(spark, tables)
    assert len(built) == 1
