"""Propensity models: MLlib pipelines trained, stored, evaluated and applied.

Model 1 is a logistic regression on bounces and time on site.  Model 2 adds
checkout progress, page views and five categorical features.  Both fit with an
intercept, no penalty and no class weights.  Every preparation step (casts,
mean imputation of page views, category vocabularies) is a stage of the stored
pipeline, so a loaded model scores new rows exactly as the fitted one did.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.auc import class_counts, roc_auc
from shopsignal.plans.features import (
    BASIC_FEATURES,
    CATEGORICAL_FEATURES,
    SESSION_COLUMNS,
    SESSION_KEY,
    FeatureInputs,
)
from shopsignal.runtime import latest_version, new_version, output_path, publish, source_tag
from shopsignal.sources.versions import replace_table

BASIC_MODEL = "classification_model"
SESSION_MODEL = "classification_model_2"
PROB = "_prob"
LEVEL_PREFIX = "v:"  # categories are prefixed before indexing so the empty string stays a valid level
NUMERIC_INPUTS = ("latest_ecommerce_progress", "bounces", "time_on_site", "pageviews")


class SingleClassError(ValueError):
    """Training rows hold only one label value, so the model has no finite fit."""


def _regression(max_iter: int, tol: float) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
    )


def basic_pipeline(max_iter: int = 200, tol: float = 1e-12) -> Pipeline:
    prepare = SQLTransformer(
        statement=f"SELECT *, CAST({C.LABEL} AS DOUBLE) AS _label, "
        "CAST(bounces AS DOUBLE) AS _bounces, CAST(time_on_site AS DOUBLE) AS _time_on_site FROM __THIS__"
    )
    assemble = VectorAssembler(inputCols=["_bounces", "_time_on_site"], outputCol="_features")
    return Pipeline(stages=[prepare, assemble, _regression(max_iter, tol)])


def session_pipeline(max_iter: int = 300, tol: float = 1e-12) -> Pipeline:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS _n_{c}" for c in NUMERIC_INPUTS)
    levels = ", ".join(f"concat('{LEVEL_PREFIX}', {c}) AS _c_{c}" for c in CATEGORICAL_FEATURES)
    prepare = SQLTransformer(
        statement=f"SELECT *, CAST({C.LABEL} AS DOUBLE) AS _label, {casts}, {levels} FROM __THIS__"
    )
    impute = Imputer(
        inputCols=[f"_n_{c}" for c in NUMERIC_INPUTS],
        outputCols=[f"_f_{c}" for c in NUMERIC_INPUTS],
        strategy="mean",
    )
    index = StringIndexer(
        inputCols=[f"_c_{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"_i_{c}" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encode = OneHotEncoder(
        inputCols=[f"_i_{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"_v_{c}" for c in CATEGORICAL_FEATURES],
        dropLast=True,
    )
    assemble = VectorAssembler(
        inputCols=[f"_f_{c}" for c in NUMERIC_INPUTS] + [f"_v_{c}" for c in CATEGORICAL_FEATURES],
        outputCol="_features",
    )
    return Pipeline(stages=[prepare, impute, index, encode, assemble, _regression(max_iter, tol)])


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit on ``rows``; raises :class:`SingleClassError` when only one label value occurs.

    The rows are persisted for the iterative passes of the solver and
    released afterwards.  Every solver iteration is one distributed pass.
    """
    rows = rows.persist()
    try:
        n, positives = class_counts(rows, C.LABEL)
        if positives == 0 or positives == n:
            raise SingleClassError(f"training rows hold a single class ({positives} positives of {n})")
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


ROWS_PER_TASK = 20_000


def fit_merged(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The model of :func:`fit`, from each distinct row once with its number as weight.

    Means and levels are still those of all rows, and the weighted loss is the
    same sum.  The solver's many passes go over fewer rows, in no more tasks
    than these are worth.
    """
    *prepare, regression = pipeline.getStages()
    prepared = Pipeline(stages=prepare).fit(rows)
    merged = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("_weight")).persist()
    try:
        few = merged.coalesce(-(-merged.count() // ROWS_PER_TASK))
        fitted = regression.copy({regression.weightCol: "_weight"}).fit(prepared.transform(few))
        return PipelineModel([*prepared.stages, fitted])
    finally:
        merged.unpersist()


def model_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Fitted weights as rows (term, level, weight); level is NULL for the intercept and numeric terms."""
    regression = model.stages[-1]
    coefficients = regression.coefficients.toArray().tolist()
    rows = [("intercept", None, float(regression.intercept))]
    indexers = [s for s in model.stages if hasattr(s, "labelsArray")]
    if indexers:
        numeric = list(NUMERIC_INPUTS)
        rows += [(name, None, coefficients[i]) for i, name in enumerate(numeric)]
        offset = len(numeric)
        for feature, labels in zip(CATEGORICAL_FEATURES, indexers[0].labelsArray):
            for j, level in enumerate(labels):
                rows.append((feature, level[len(LEVEL_PREFIX) :], coefficients[offset + j]))
            offset += len(labels)
        return spark.createDataFrame(rows, "term string, level string, weight double")
    rows += [(name, None, coefficients[i]) for i, name in enumerate(BASIC_FEATURES)]
    return spark.createDataFrame([(t, w) for t, _, w in rows], "term string, weight double")


def save_model(spark: SparkSession, model: PipelineModel, root: str, name: str) -> str:
    """Store a fitted pipeline as the newest version of ``root/name``.

    Every version has a folder of its own and counts only once it is complete,
    so jobs that still read an earlier one are not disturbed.
    """
    path = new_version(posixpath.join(root, name))
    model.write().save(path)
    publish(spark, path)
    return path


def load_model(spark: SparkSession, root: str, name: str) -> PipelineModel | None:
    """The newest complete version of ``root/name``; None if there is none yet."""
    path = latest_version(spark, posixpath.join(root, name))
    return PipelineModel.load(path) if path else None


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Model namespace of the models trained from one data folder."""
    return output_path(spark, "models", source_tag(data_dir))


def with_probability(model: PipelineModel, rows: DataFrame, prob_col: str = PROB) -> DataFrame:
    """``rows`` plus the probability of label 1, all input columns unchanged."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, vector_to_array("_probability")[1].alias(prob_col))


def evaluate(model: PipelineModel, rows: DataFrame, num_bins: int = 0) -> dict:
    """Rows, positives, ROC AUC (None with one class) of a model on labelled rows."""
    scored = with_probability(model, rows).select(PROB, C.LABEL).persist()
    try:
        counts = class_counts(scored, C.LABEL)
        auc = roc_auc(scored, PROB, C.LABEL, num_bins=num_bins, counts=counts)
    finally:
        scored.unpersist()
    return {"rows": counts[0], "positives": counts[1], "roc_auc": auc}


EVALUATION_SCHEMA = "model_name string, rows bigint, positives bigint, roc_auc double"


def graded(df: DataFrame) -> DataFrame:
    return df.withColumn("model_quality", C.quality_grade(F.col("roc_auc")))


def predict(model: PipelineModel, rows: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Input rows plus ``predicted_<label>`` (1 when P(1) > 0.5) and ``predicted_<label>_probs``."""
    scored = model.transform(rows)
    probs = vector_to_array("_probability")
    return scored.select(
        *rows.columns,
        F.when(probs[1] > 0.5, 1).otherwise(0).cast("long").alias(f"predicted_{label}"),
        F.array(
            F.struct(F.lit(1).cast("long").alias("label"), probs[1].alias("prob")),
            F.struct(F.lit(0).cast("long").alias("label"), probs[0].alias("prob")),
        ).alias(f"predicted_{label}_probs"),
    )


# ---------------------------------------------------------------------------
# Study steps over a data folder


class Study:
    """Feature sets, models and outputs of one data folder, with labels built once."""

    def __init__(self, spark: SparkSession, data_dir: str, windows=C.DEFAULT_WINDOWS):
        self.spark = spark
        self.data_dir = data_dir
        self.windows = windows
        self.inputs = FeatureInputs(spark, data_dir)
        self.root = model_root(spark, data_dir)
        self._basic_rows = self.inputs.basic_rows(windows[:2])
        self._session_rows = self.inputs.session_rows(windows)

    def persist_features(self) -> None:
        """Keep the labels and both feature sets (first visits only, much smaller than the sessions) for repeated use."""
        self.inputs.labels = self.inputs.labels.persist()
        self._basic_rows = self.inputs.basic_rows(self.windows[:2]).persist()
        self._session_rows = self.inputs.session_rows(self.windows).persist()

    def release_features(self) -> None:
        self._basic_rows.unpersist()
        self._session_rows.unpersist()
        self.inputs.labels.unpersist()

    def basic(self, split: str) -> DataFrame:
        return self._basic_rows.where(F.col("split") == split).select(*BASIC_FEATURES, C.LABEL)

    def session(self, split: str) -> DataFrame:
        return self._session_rows.where(F.col("split") == split).select(*SESSION_COLUMNS[1:])

    def train_basic(self) -> PipelineModel:
        model = fit(basic_pipeline(), self.basic("train"))
        save_model(self.spark, model, self.root, BASIC_MODEL)
        return model

    def train_session(self) -> PipelineModel:
        model = fit(session_pipeline(), self.session("train").drop("unique_session_id"))
        save_model(self.spark, model, self.root, SESSION_MODEL)
        return model

    def load(self, name: str) -> PipelineModel | None:
        return load_model(self.spark, self.root, name)

    def evaluation_rows(self, basic_model: PipelineModel, session_model: PipelineModel, num_bins: int = 0):
        return [
            {"model_name": BASIC_MODEL, **evaluate(basic_model, self.basic("evaluate"), num_bins)},
            {"model_name": SESSION_MODEL, **evaluate(session_model, self.session("evaluate"), num_bins)},
        ]

    def table_path(self, name: str) -> str:
        return output_path(self.spark, "study", source_tag(self.data_dir), name)


def _stored_or_trained(study: Study, name: str) -> PipelineModel:
    """The stored model of that name, trained and stored first when there is none yet."""
    stored = study.load(name)
    if stored is not None:
        return stored
    return study.train_basic() if name == BASIC_MODEL else study.train_session()


def run_train_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 1 on the training window, store it as ``classification_model`` and return its weights."""
    return model_weights(spark, Study(spark, data_dir).train_basic())


def run_train_session_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 on the training window, store it as ``classification_model_2`` and return its weights."""
    return model_weights(spark, Study(spark, data_dir).train_session())


def _evaluate_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    study = Study(spark, data_dir)
    model = _stored_or_trained(study, name)
    rows = study.basic("evaluate") if name == BASIC_MODEL else study.session("evaluate")
    result = evaluate(model, rows)
    df = spark.createDataFrame([(result["roc_auc"],)], "roc_auc double")
    return graded(df)


def run_evaluate_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and grade of the stored model 1 on the evaluate window."""
    return _evaluate_one(spark, data_dir, BASIC_MODEL)


def run_evaluate_session_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and grade of the stored model 2 on the evaluate window."""
    return _evaluate_one(spark, data_dir, SESSION_MODEL)


def run_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored models evaluated on the same evaluate window."""
    study = Study(spark, data_dir)
    rows = study.evaluation_rows(_stored_or_trained(study, BASIC_MODEL), _stored_or_trained(study, SESSION_MODEL))
    df = spark.createDataFrame([tuple(r[k] for k in ("model_name", "rows", "positives", "roc_auc")) for r in rows], EVALUATION_SCHEMA)
    return graded(df)


def score_new_visitors(study: Study, model: PipelineModel) -> DataFrame:
    """Predictions of model 2 on the score window, stored as the current ones and read back sorted by class."""
    predictions = replace_table(predict(model, study.session("score")), study.table_path("predictions"))
    # the session id spreads the two classes over all sort partitions
    return predictions.orderBy(F.col(f"predicted_{C.LABEL}").desc(), "unique_session_id")


def run_score_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return score_new_visitors(study, _stored_or_trained(study, SESSION_MODEL))


def run_save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2, store it, load it back and score the evaluate window with both."""
    study = Study(spark, data_dir)
    fitted = fit(session_pipeline(), study.session("train").drop("unique_session_id"))
    reloaded = PipelineModel.load(save_model(spark, fitted, study.root, SESSION_MODEL))
    rows = study.session("evaluate")
    first = with_probability(fitted, rows, "prob_fitted")
    both = with_probability(reloaded, first, "prob_reloaded")
    return both.select(*SESSION_KEY[1:], "prob_fitted", "prob_reloaded")
