"""Model jobs: features, splits, the default logistic regression, its
cross-validation and tuning, and the reports drawn from the tuned model.

Model rows are the labelled uploads whose district, population, income (read
from its text) and age are present.  Training and test rows come from a
seeded hash of (entity, year); folds from another seeded hash.

Tuning fits 12 settings x 3 folds plus a refit.  Every job fits on the tables
as they are now; pass the result of ``tuned`` to several reports to share one fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.operators import metrics, modeling
from panelyze.operators.frames import preview
from panelyze.operators.rates import label_rows
from panelyze.operators.unseen import score_unseen_groups
from panelyze.plans import county, series, uploads
from panelyze.session import fresh_path, materialize
from panelyze.sources.tables import read_table

ROW_ID = ("source_file", "row_index", "entity", "year", "label")


def model_rows(spark: SparkSession, tables: str) -> DataFrame:
    return modeling.model_rows(uploads.labelled_uploads(spark, tables))


def prepared(spark: SparkSession, tables: str) -> modeling.Prepared:
    rows = model_rows(spark, tables).select(*ROW_ID, *modeling.NUMERIC_FEATURES)
    return modeling.prepare(rows, "entity", ("entity", "year"))


def index_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Each district's row count and its one-hot index (most frequent first)."""
    return modeling.category_index(model_rows(spark, tables), "entity")


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """The feature vector of every model row, flattened: index of the one-hot
    entry, vector width minus three, and the three numbers.  Indexes are joined
    from the ranked districts, so their list stays distributed."""
    rows = model_rows(spark, tables)
    index = materialize(modeling.category_index(rows, "entity").select("entity", "entity_index"), "entity_index")
    n = index.agg(F.count(F.lit(1)).cast("int").alias("n")).scalar()
    return rows.join(index, "entity").select(
        *ROW_ID, "entity_index", n.alias("n_entities"), "population", "income", "age")


def hash_split(spark: SparkSession, tables: str) -> DataFrame:
    rows = modeling.with_split(model_rows(spark, tables), ("entity", "year"))
    return rows.select(*ROW_ID, "bucket", "split")


def random_split(spark: SparkSession, tables: str, seed: int = modeling.SPLIT_SEED) -> DataFrame:
    """A seeded random 70/30 split of the model rows.  Unlike the hash split it
    depends on the partitioning of the input, so reruns agree only when the
    input is read the same way."""
    rows = model_rows(spark, tables).select(*ROW_ID)
    train, test = rows.randomSplit([0.7, 0.3], seed=seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def _default_fit(spark: SparkSession, tables: str):
    """(prepared rows, default model fitted on the training rows)."""
    prep = prepared(spark, tables)
    return prep, modeling.fit(prep.train)


def fit_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients and intercept of the default model fitted on the training rows."""
    prep, model = _default_fit(spark, tables)
    return modeling.coefficient_table(prep, model)


def predict_test_rows(spark: SparkSession, tables: str) -> DataFrame:
    prep, model = _default_fit(spark, tables)
    scored = modeling.with_probability(model.transform(prep.test))
    return scored.select(*ROW_ID, F.col("probability_1").alias("probability"), "prediction")


def evaluation_row(train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """One row: n_train, n_test, exact test AUC and the confusion counts."""
    scored = materialize(modeling.with_probability(scored_test).select(
        "label", "prediction", F.col("probability_1").alias("score")), "scored_rows")
    counts = metrics.confusion_counts(scored)
    auc = metrics.roc_auc(scored).select("auc")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    n_test = scored.agg(F.count(F.lit(1)).alias("n_test"))
    # Four one-row aggregates side by side: scalar subqueries instead of joins.
    return counts.select(
        n_train.select("n_train").scalar().alias("n_train"),
        n_test.select("n_test").scalar().alias("n_test"),
        auc.select("auc").scalar().alias("test_auc"),
        "tp", "fp", "fn", "tn")


def train_evaluate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the default model, print its coefficients and intercept, and report
    test AUC and confusion counts."""
    prep, model = _default_fit(spark, tables)
    print("Coefficients:", model.coefficients)
    print("Intercept:", model.intercept)
    return evaluation_row(prep.train, model.transform(prep.test))


def cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Three-fold AUCs of the default model on the training rows, and its test AUC."""
    prep, model = _default_fit(spark, tables)
    aucs = modeling.fold_aucs(prep)
    test_auc = modeling.auc_evaluator().evaluate(model.transform(prep.test))
    schema = T.StructType([T.StructField("avg_auc", T.DoubleType()),
                           T.StructField("fold_aucs", T.ArrayType(T.DoubleType())),
                           T.StructField("test_auc", T.DoubleType())])
    return spark.createDataFrame([(sum(aucs) / len(aucs), aucs, float(test_auc))], schema)


def score_later_years(spark: SparkSession, tables: str, last_year: int = 2018, model_path: str | None = None) -> DataFrame:
    """Learn from the years up to ``last_year`` and predict the later ones.

    The model (the tuned setting: a full L2 penalty) is saved below
    ``model_path`` and the later years are scored with what is read back.  A
    district without rows in the earlier years is scored by its numbers alone.
    Prints the AUC and the first predictions.  Without earlier rows there is no
    model, and probabilities and predictions are NULL.
    """
    rows = model_rows(spark, tables).select(*ROW_ID, *modeling.NUMERIC_FEATURES)
    earlier, later = rows.where(F.col("year") <= last_year), rows.where(F.col("year") > last_year)
    if earlier.isEmpty():
        return later.select(*ROW_ID, F.lit(False).alias("known_entity"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("double").alias("prediction"))
    path = model_path or fresh_path(spark, "later_years_model")
    modeling.fit_and_save(earlier, "entity", path, regParam=1.0, elasticNetParam=0.0)
    scored = materialize(modeling.score_saved(later, "entity", path).select(
        *ROW_ID, "known_entity", "probability", "prediction"), "later_years")
    auc = metrics.roc_auc(scored.select("label", F.col("probability").alias("score"))).first()["auc"]
    print(f"AUC of the years after {last_year}: {auc}")
    preview(scored, [*ROW_ID, "probability"], 20).show(truncate=False)
    return scored


# --- tuning ---------------------------------------------------------------------

def tuned(spark: SparkSession, tables: str):
    """(prepared rows, cross-validator model, grid results)."""
    prep = prepared(spark, tables)
    return prep, *modeling.grid_search(prep)


_GRID_SCHEMA = T.StructType([T.StructField("reg_param", T.DoubleType()),
                             T.StructField("elastic_net_param", T.DoubleType()),
                             T.StructField("avg_auc", T.DoubleType())])


def _best_index(results) -> int:
    best = 0
    for i, r in enumerate(results):
        if r[2] > results[best][2]:
            best = i
    return best


def grid_search(spark: SparkSession, tables: str) -> DataFrame:
    _, _, results = tuned(spark, tables)
    return spark.createDataFrame(results, _GRID_SCHEMA)


def _best_scores(fitted: tuple, rows: str) -> DataFrame:
    prep, cv_model, _ = fitted
    data = prep.train if rows == "train" else prep.test
    scored = modeling.with_probability(cv_model.bestModel.transform(data))
    return scored.select("label", "prediction", F.col("probability_1").alias("score"))


def best_model(spark: SparkSession, tables: str) -> DataFrame:
    """The best setting (first on a tie), refitted on all training rows and scored on the test rows."""
    fitted = tuned(spark, tables)
    results = fitted[2]
    b = results[_best_index(results)]
    auc = metrics.roc_auc(_best_scores(fitted, "test")).select("auc")
    return spark.range(1).select(
        F.lit(b[0]).alias("reg_param"), F.lit(b[1]).alias("elastic_net_param"),
        F.lit(b[2]).alias("avg_auc"), auc.scalar().alias("test_auc"))


def tune_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every setting with its cross-validated AUC; the best is flagged and scored
    on the test rows.  The best model's training AUC is printed."""
    fitted = tuned(spark, tables)
    results = fitted[2]
    best = _best_index(results)
    train_auc = metrics.roc_auc(_best_scores(fitted, "train")).select("auc").first()[0]
    print("Best model training AUC:", train_auc)
    test_auc = metrics.roc_auc(_best_scores(fitted, "test")).select("auc").scalar()
    grid_df = spark.createDataFrame([(*r, i) for i, r in enumerate(results)],
                                    T.StructType([*_GRID_SCHEMA.fields, T.StructField("grid_index", T.IntegerType())]))
    is_best = F.col("grid_index") == best
    return grid_df.select("reg_param", "elastic_net_param", "avg_auc", is_best.alias("is_best"),
                          F.when(is_best, test_auc).alias("test_auc"))


def training_auc(spark: SparkSession, tables: str) -> DataFrame:
    """AUC of the tuned model on its own training rows."""
    scored = _best_scores(tuned(spark, tables), "train")
    return metrics.roc_auc(scored).select(
        F.col("auc").alias("train_auc"), (F.col("n_pos") + F.col("n_neg")).alias("n_train"))


def model_roc_curve(spark: SparkSession, tables: str, fitted: tuple | None = None) -> DataFrame:
    """ROC curve of the tuned model on its training rows."""
    return metrics.roc_curve(_best_scores(fitted or tuned(spark, tables), "train"))


def test_auc_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """AUC of the tuned model on the test rows of each year, to show whether the
    model holds up across years; one row per year with its class counts."""
    prep, cv_model, _ = tuned(spark, tables)
    scored = modeling.with_probability(cv_model.bestModel.transform(prep.test))
    return metrics.roc_auc(scored.select("year", "label", F.col("probability_1").alias("score")),
                           group_by=["year"])


def named_coefficients(spark: SparkSession, tables: str, fitted: tuple | None = None) -> DataFrame:
    prep, cv_model, _ = fitted or tuned(spark, tables)
    return modeling.coefficient_table(prep, cv_model.bestModel)


def chart_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The data behind every chart, in one long table: chart, series, x, y.

    trend (year, baseline), trend_change (year, fraction), label_map and
    gap_map (series = district code, x = year), roc (fpr, tpr of the tuned
    model on its training rows), coefficients (series = feature name,
    x = feature index) and confusion (series = true label, x = predicted
    class, y = count; the default model on the test rows).
    """
    def long(df, chart, series_col, x, y):
        return df.select(F.lit(chart).alias("chart"),
                         (F.col(series_col).cast("string") if series_col else F.lit(None).cast("string")).alias("series"),
                         F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))

    prep, model = _default_fit(spark, tables)
    fitted = prep, *modeling.grid_search(prep)
    scored = model.transform(prep.test)
    confusion = metrics.confusion_matrix(scored).select(
        "label", F.explode(F.array(F.struct(F.lit(0.0).alias("pred"), F.col("pred_0").alias("n")),
                                   F.struct(F.lit(1.0).alias("pred"), F.col("pred_1").alias("n")))).alias("c")
    ).select("label", "c.pred", "c.n")
    parts = [
        long(uploads.report_trend(spark, tables), "trend", None, "year", "baseline"),
        long(uploads.report_trend_change(spark, tables), "trend_change", None, "year", "pct_change"),
        long(uploads.report_label_map(spark, tables), "label_map", "code", "year", "label"),
        long(uploads.report_gap_map(spark, tables), "gap_map", "code", "year", "gap"),
        long(model_roc_curve(spark, tables, fitted), "roc", None, "fpr", "tpr"),
        long(named_coefficients(spark, tables, fitted), "coefficients", "feature_name", "feature_index", "coefficient"),
        long(confusion, "confusion", "label", "pred", "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- the county model -------------------------------------------------------------

def train_county_model(spark: SparkSession, tables: str, panel_path: str | None = None) -> DataFrame:
    """The default model on the built county panel: one-hot of place_id, then
    population, income and age; split by a hash of (place_id, period)."""
    if panel_path is None:
        panel = series.build_county_panel(spark, tables)
    else:
        panel = series.read_panel_table(spark, panel_path)
    labelled = label_rows(panel, "incidents", "population", "period")
    rows = modeling.model_rows(labelled, "place_id", {
        "population": F.col("population").cast("double"),
        "income": F.col("income").cast("double"),
        "age": F.col("age").cast("double"),
    })
    if rows.isEmpty():
        # No complete county: nothing to fit or score.
        return spark.createDataFrame([(0, 0, None, 0, 0, 0, 0)], _EVALUATION_SCHEMA)
    prep = modeling.prepare(rows, "place_id", ("place_id", "period"))
    if prep.train.isEmpty():
        # Nothing to learn from: every row keeps the default class, 0.0, and there is no ranking to rate.
        n_test, n_above = prep.test.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1.0)).first()
        return spark.createDataFrame([(0, n_test, None, 0, 0, n_above, n_test - n_above)], _EVALUATION_SCHEMA)
    model = modeling.fit(prep.train)
    return evaluation_row(prep.train, model.transform(prep.test))


def score_unseen_states(spark: SparkSession, tables: str) -> DataFrame:
    """Does the model work for states it has never seen?  Each state's counties
    are scored by a regression on population, income and age that was fitted to
    all other states.  Prints the AUC of every state with both labels and of
    all rows together."""
    states = read_table(spark, tables, "places").select("place_id", F.col("parent_id").alias("state_id"))
    rows = materialize(county.comparable_counties(spark, tables).join(states, "place_id").select(
        "place_id", "period", "state_id", "label", *county.COUNTY_FEATURES), "counties_by_state")
    scored = materialize(score_unseen_groups(rows, "state_id", county.COUNTY_FEATURES).select(
        "place_id", "period", "state_id", "label", "probability"), "unseen_states")
    by_state = metrics.roc_auc(scored, score="probability", group_by=["state_id"]).where("auc IS NOT NULL")
    by_state.orderBy("state_id").show(by_state.count(), truncate=False)  # one row per state
    print("AUC of all states together:", metrics.roc_auc(scored, score="probability").first()["auc"])
    return scored


_EVALUATION_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("test_auc", T.DoubleType()), T.StructField("tp", T.LongType()),
    T.StructField("fp", T.LongType()), T.StructField("fn", T.LongType()), T.StructField("tn", T.LongType()),
])
