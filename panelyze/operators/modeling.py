"""Logistic-regression modelling of the above-average label.

Features are a one-hot encoding of the entity followed by population, income
and age, unscaled (standardisation happens inside the solver).  Rows are split
into training and test rows by a seeded hash of the entity and year, and
cross-validation folds are assigned the same way, so results never depend on
how the data happens to be partitioned.  Fitting, scoring and evaluation use
``pyspark.ml``; every result comes back as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import decimal_text_to_double, hash_bucket, is_usable
from panelyze.operators.ordering import running_totals
from panelyze.session import materialize

NUMERIC_FEATURES = ("population", "income", "age")
SPLIT_SEED = 3456
FOLD_SEED = 789
TRAIN_PERCENT = 70

# Each block of rows adds a gradient as wide as the model, so blocks are larger than the default of 1 MB.
_BLOCK_MB = 32.0

# The tuning grid: every regularisation strength with a pure L2 and a pure L1 penalty.
REG_PARAMS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
ELASTIC_NET_PARAMS = (0.0, 1.0)


def model_rows(labelled: DataFrame, category: str = "entity",
               numeric: dict[str, F.Column] | None = None) -> DataFrame:
    """Labelled rows usable for modelling: category and numeric features present.

    ``numeric`` maps feature names to expressions (default: population,
    income read from its text, age); every feature must be neither NULL nor NaN.
    """
    numeric = numeric or {
        "population": F.col("population").cast("double"),
        "income": decimal_text_to_double("income"),
        "age": F.col("age").cast("double"),
    }
    df = labelled.withColumns(numeric)
    cond = F.col(category).isNotNull()
    for name in numeric:
        cond = cond & is_usable(name)
    return df.where(cond)


def category_index(rows: DataFrame, category: str = "entity") -> DataFrame:
    """One row per category: n_rows and its index (most frequent first, ties by
    code point).  The rank is a distributed running count, not a global window."""
    counts = rows.groupBy(category).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = running_totals(
        counts.withColumn("_neg", -F.col("n_rows")).withColumn("_one", F.lit(1)),
        ["_neg", category], ["_one"])
    return ranked.select(category, "n_rows", (F.col("cum__one") - 1).cast("int").alias("entity_index"))


def feature_pipeline(category: str = "entity", numeric: Sequence[str] = NUMERIC_FEATURES,
                     accept_new: bool = False) -> Pipeline:
    """Index the category (most frequent first), one-hot it keeping every
    level, and assemble it with the numeric features.

    With ``accept_new``, a category without rows at fitting time has no one-hot
    entry set; otherwise it is an error.
    """
    indexer = StringIndexer(inputCol=category, outputCol="category_index",
                            stringOrderType="frequencyDesc", handleInvalid="keep" if accept_new else "error")
    # New categories share a level behind all others, which is the one left out.
    encoder = OneHotEncoder(inputCols=["category_index"], outputCols=["category_vector"], dropLast=accept_new)
    assembler = VectorAssembler(inputCols=["category_vector", *numeric], outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler])


def with_split(rows: DataFrame, key: Sequence[str], seed: int = SPLIT_SEED,
               train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` (0-99, a seeded hash of the key) and ``split`` (train/test)."""
    bucket = hash_bucket(seed, *key)
    return (rows.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < train_percent, "train").otherwise("test")))


def train_test_split(rows: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = SPLIT_SEED,
                     method: str = "hash", keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test).

    ``method='hash'`` puts a row in training when the seeded hash bucket of its
    ``keys`` is below the training share; the result does not depend on
    partitioning, and rows with equal keys stay together.  ``method='random'``
    uses Spark's ``randomSplit``, which depends on how the input is partitioned.
    """
    if method == "random":
        train, test = rows.randomSplit(list(weights), seed=seed)
        return train, test
    if not keys:
        raise ValueError("a hash split needs the key columns")
    share = round(100 * weights[0] / sum(weights))
    marked = with_split(rows, keys, seed, share)
    return (marked.where(F.col("split") == "train").drop("bucket", "split"),
            marked.where(F.col("split") == "test").drop("bucket", "split"))


def with_folds(rows: DataFrame, key: Sequence[str], folds: int = 3, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold`` (0..folds-1) from a seeded hash of the key."""
    return rows.withColumn("fold", hash_bucket(seed, *key, modulus=folds))


class NarrowLogisticRegressionModel(PipelineModel):
    """A logistic regression on the features ``kept`` out of ``size``; all others have coefficient 0."""

    def __init__(self, stages: list, size: int, kept: Sequence[int]):
        super().__init__(stages)
        self.intercept = stages[-1].intercept
        self.coefficients = SparseVector(size, kept, stages[-1].coefficients.toArray())


class NarrowLogisticRegression(LogisticRegression):
    """A logistic regression that leaves out features which an L1 penalty is sure to keep at 0.

    A row pulls a coefficient by less than its feature's value, so a feature
    whose values add up to less than the penalty never leaves 0.  That holds for
    every category with a small share of the rows, and a fit without them has
    the same optimum and sends no gradient as wide as the list of categories.
    """

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel | NarrowLogisticRegressionModel:
        penalty = self.getRegParam() * self.getElasticNetParam()
        if not penalty:
            return super()._fit(dataset)
        # One number per feature: the size of the model.
        found = dataset.select(Summarizer.metrics("normL1", "std", "count").summary(F.col(self.getFeaturesCol())).alias("s")).first()["s"]
        total, spread = found["normL1"].toArray(), found["std"].toArray()
        pull = np.divide(total, found["count"] * spread, out=np.zeros(len(total)), where=spread > 0)
        kept = np.flatnonzero(pull >= min(penalty * (1 - 1e-9), pull.max())).tolist()
        narrow = VectorSlicer(inputCol=self.getFeaturesCol(), outputCol="kept_features", indices=kept)
        model = super(NarrowLogisticRegression, self.copy({self.featuresCol: "kept_features"}))._fit(narrow.transform(dataset))
        return NarrowLogisticRegressionModel([narrow, model], len(total), kept)


def logistic(**params) -> LogisticRegression:
    """A binary logistic regression with Spark's defaults unless overridden:
    no regularisation, intercept, standardised features, 100 iterations, tol 1e-6."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxBlockSizeInMB=_BLOCK_MB, **params)


def auc_evaluator() -> BinaryClassificationEvaluator:
    """Exact ROC AUC (no down-sampling of thresholds; ties count one half)."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC", numBins=0)


def _above_average(probabilities: str) -> F.Column:
    """The probability of label 1.0.  One that rounds to 0 or 1 becomes the next number
    between them, since a logistic model is never certain."""
    p = vector_to_array(probabilities)[1]
    return F.greatest(F.least(p, F.lit(1 - 2.0 ** -53)), F.lit(2.0 ** -1022))


def with_probability(scored: DataFrame) -> DataFrame:
    """Add ``probability_1``: the predicted probability of label 1.0."""
    return scored.withColumn("probability_1", _above_average("probability"))


@dataclass
class Prepared:
    """Model rows with features, split and folds, ready for fitting."""
    features: DataFrame
    index: DataFrame  # each category and its entity_index, the place of its one-hot entry
    category: str
    n_categories: int
    train: DataFrame
    test: DataFrame

    @property
    def categories(self) -> list[str]:
        """The categories in the order of their one-hot entries."""
        return [r[0] for r in self.index.orderBy("entity_index").select(self.category).collect()]


def with_category(rows: DataFrame, category: str) -> DataFrame:
    """Add ``_category``: feature names must not be empty, category names may be, so a marked copy is indexed."""
    return rows.withColumn("_category", F.concat(F.lit("="), F.col(category)))


def prepare(rows: DataFrame, category: str, split_key: Sequence[str],
            numeric: Sequence[str] = NUMERIC_FEATURES) -> Prepared:
    """Build the feature vectors of all model rows and split the rows.

    The features are stored once, so that fits and evaluations need not build
    them from the source tables again.  Their names stay in the index table: as
    metadata of the vectors they would travel with every task of every
    iteration, which takes longer than the fit when there are many categories.
    """
    index = materialize(category_index(rows, category).select(category, "entity_index"), "category_index")
    n = index.count()
    places = F.array("entity_index", *[F.lit(n + i) for i in range(len(numeric))])
    # The stored form of a sparse vector: kind 0, size, places and values.
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(n + len(numeric)).alias("size"),
                      places.alias("indices"), F.array(F.lit(1.0), *numeric).alias("values"))
    marked = with_folds(with_split(rows.join(index, category), split_key), split_key)
    stored = (marked.repartition(*split_key).sortWithinPartitions("entity_index", *split_key, *numeric)
              .select(*rows.columns, "bucket", "split", "fold", vector.alias("features")))
    schema = T.StructType([*stored.schema.fields[:-1], T.StructField("features", VectorUDT())])
    feats = materialize(stored, "features", schema)
    return Prepared(feats, index, category, n, feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test"))


def _in_few_parts(train: DataFrame) -> DataFrame:
    """``train`` in at most one partition per core.

    In every iteration each partition sends a gradient as wide as the model, so
    more partitions mean more to send and to add up, not a faster fit.
    """
    return train.coalesce(train.sparkSession.sparkContext.defaultParallelism)


def fit(train: DataFrame, **params) -> LogisticRegressionModel:
    """Fit on ``train``, keeping the training table cached during the fit."""
    cached = _in_few_parts(train.select("features", "label")).persist()
    try:
        return logistic(**params).fit(cached)
    finally:
        cached.unpersist()


def fit_and_save(rows: DataFrame, category: str, path: str, **params) -> None:
    """Fit features and a logistic regression on ``rows`` and save both as one model below ``path``.

    The fit goes on until the optimum is met closely, since saved scores are compared over time.
    """
    cached = with_category(rows, category).persist()
    try:
        features = feature_pipeline("_category", accept_new=True).fit(cached)
        # The solver needs no feature names, which would travel with every task.
        unnamed = features.transform(cached).select(F.col("features").alias("features", metadata={}), "label")
        model = fit(unnamed, tol=1e-10, maxIter=1000, **params)
        PipelineModel([*features.stages, model]).write().save(path)
    finally:
        cached.unpersist()


def score_saved(rows: DataFrame, category: str, path: str) -> DataFrame:
    """Score ``rows`` with the model saved below ``path``.

    Adds ``known_<category>``, whether the model was fitted on rows of that
    category, the ``probability`` of label 1.0, and ``prediction``, 1.0 when
    that is above one half.
    """
    model = PipelineModel.load(path)
    probability = _above_average("_probability")
    known = F.col("category_index") < len(model.stages[0].labels)
    model.stages[-1].setProbabilityCol("_probability").setPredictionCol("_prediction")
    return model.transform(with_category(rows, category)).select(
        *rows.columns, known.alias(f"known_{category}"), probability.alias("probability"),
        F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def coefficient_table(prep: Prepared, model: LogisticRegressionModel, prefix: str = "entity_",
                      numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row per feature (index, name, coefficient) plus index -1 for the intercept.

    One-hot entries are named ``prefix`` and their category.  The table has as
    many rows as the model has coefficients: the size of the model, not of the
    data.
    """
    spark = prep.index.sparkSession
    values = np.append(model.intercept, model.coefficients.toArray())
    coefficients = spark.createDataFrame(pa.table({
        "feature_index": pa.array(np.arange(-1, len(values) - 1), pa.int32()), "coefficient": pa.array(values)}))
    others = [(-1, "intercept"), *((prep.n_categories + i, name) for i, name in enumerate(numeric))]
    names = prep.index.select(F.col("entity_index").alias("feature_index"),
                              F.concat(F.lit(prefix), prep.category).alias("feature_name")).unionByName(
        spark.createDataFrame(others, "feature_index int, feature_name string"))
    return names.join(coefficients, "feature_index")


def fold_aucs(prep: Prepared, folds: int = 3, **params) -> list[float]:
    """Validation AUC of each fold for a model fitted on the other folds.

    The folds are fitted at the same time, since an iteration alone leaves most cores waiting.
    """
    train = _in_few_parts(prep.train.select("features", "label", "fold")).persist()

    def validate(k: int) -> float:
        model = logistic(**params).fit(train.where(F.col("fold") != k))
        return float(auc_evaluator().evaluate(model.transform(train.where(F.col("fold") == k))))

    try:
        with ThreadPool(folds) as pool:
            return pool.map(inheritable_thread_target(prep.train.sparkSession)(validate), range(folds))
    finally:
        train.unpersist()


def grid() -> list:
    lr = NarrowLogisticRegression(featuresCol="features", labelCol="label", maxBlockSizeInMB=_BLOCK_MB)
    return (ParamGridBuilder()
            .addGrid(lr.regParam, list(REG_PARAMS))
            .addGrid(lr.elasticNetParam, list(ELASTIC_NET_PARAMS))
            .build()), lr


def grid_search(prep: Prepared, parallelism: int = 4):
    """Cross-validate the grid on the training rows (folds fixed by hash).

    Returns the fitted CrossValidatorModel, whose ``bestModel`` is refitted on
    all training rows, and the list of (reg_param, elastic_net_param, avg_auc)
    in grid order.  Without regularisation the kind of penalty has no effect, so
    these settings are one problem, which takes the longest and is fitted once.
    """
    maps, lr = grid()

    def problem(pm) -> tuple[float, float]:
        return pm[lr.regParam], pm[lr.elasticNetParam] if pm[lr.regParam] else 0.0

    different = [pm for pm in maps if problem(pm) == (pm[lr.regParam], pm[lr.elasticNetParam])]
    cv = CrossValidator(estimator=lr, estimatorParamMaps=different, evaluator=auc_evaluator(),
                        foldCol="fold", parallelism=parallelism)
    train = _in_few_parts(prep.train.select("features", "label", "fold")).persist()
    try:
        cv_model = cv.fit(train)
    finally:
        train.unpersist()
    metrics = dict(zip(map(problem, different), cv_model.avgMetrics))
    return cv_model, [(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(metrics[problem(pm)])) for pm in maps]
