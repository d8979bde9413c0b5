"""Feature, training and evaluation jobs: each takes (spark, data_dir) and returns a DataFrame.

The flow follows the connect model's design: current calls, contact
statistics over all of them (own outcome included), the filtered feature
table, a seeded stratified 90/10 split, a divide-only scaler fitted on train
rows, then a baseline and an undersampled L2 logistic regression and a small
neural network.  Intermediate tables are written to the session's shared
checkpoint folder, which also cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.operators import encoding, features, metrics, models, neural, sampling
from reachgrid.operators.encoding import Vocabulary
from reachgrid.operators.models import FittedLogistic, LinearModel, Scaler
from reachgrid.operators.neural import NeuralModel
from reachgrid.session import run_folder
from reachgrid.sources.call_log import load_current_calls, table_path
from reachgrid.sources.tables import overwrite_table, stored


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current_calls(spark, data_dir)


def fixed_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """The fixed connect model stored as the ``model_weights`` table."""
    return models.load_linear_model(spark.read.parquet(table_path(data_dir, "model_weights")))


# ---------------------------------------------------------------- features

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current call with the seven features and the label, missing values kept."""
    return features.feature_table(_calls(spark, data_dir))


def build_feature_rows(spark: SparkSession, data_dir: str, calls: DataFrame | None = None) -> DataFrame:
    """Write the feature table of ``calls``, by default the log's current ones, and return it as read back."""
    rows = features.build_features(_calls(spark, data_dir) if calls is None else calls)
    return overwrite_table(rows, run_folder(spark, data_dir, "features"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table, one row per usable current call."""
    return build_feature_rows(spark, data_dir)


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current call with its contact name's number of calls."""
    return features.frequency_encode(_calls(spark, data_dir))


def target_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current call with its contact name's reach share, own outcome included."""
    return features.target_rate_encode(_calls(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected / missed label of each current call with a known outcome."""
    return features.label_encode(_calls(spark, data_dir))


def attach_contact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact statistics of earlier calls attached to later calls."""
    return features.attach_contact_stats(_calls(spark, data_dir))


def encoder_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted one-hot vocabulary of the feature table."""
    rows = build_feature_rows(spark, data_dir)
    return encoding.fit_vocabulary(rows).table


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions of each feature row."""
    rows = build_feature_rows(spark, data_dir)
    return encoding.one_hot_encode(rows, encoding.fit_vocabulary(rows))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero layout of each feature row's unscaled model vector."""
    rows = build_feature_rows(spark, data_dir)
    return encoding.assemble_entries(rows, encoding.fit_vocabulary(rows))


# ---------------------------------------------------------------- split and scale

@dataclass
class Training:
    """Everything fitted before the models: rows with their split, vocabulary and scaler."""

    rows: DataFrame
    vocab: Vocabulary
    scaler: Scaler

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def prepare_training(spark: SparkSession, data_dir: str, seed: int = 1, calls: DataFrame | None = None) -> Training:
    """Feature table, stratified split (written per visit_id), vocabulary and scaler."""
    return fit_encoders(write_split(build_feature_rows(spark, data_dir, calls), run_folder(spark, data_dir, "split"), seed))


def write_split(rows: DataFrame, folder: str, seed: int = 1) -> DataFrame:
    """Feature rows with their ``split``, written to ``folder``; it depends on visit_id, label and seed only."""
    quotas = sampling.stratified_test_quotas(sampling.class_counts(rows))
    split = sampling.pick_by_quota(rows, quotas, seed=seed, purpose="split", flag="_test")
    split = split.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")
    return overwrite_table(split, folder)


def fit_encoders(rows: DataFrame, categorical: Sequence[str] = features.CATEGORICAL_FEATURES,
                 numeric: Sequence[str] = features.NUMERIC_FEATURES) -> Training:
    """Vocabulary over all rows and scaler over the train rows."""
    return Training(rows, encoding.fit_vocabulary(rows, categorical), models.fit_scaler(rows.where(F.col("split") == "train"), numeric))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / test assignment of each feature row."""
    return prepare_training(spark, data_dir).rows.select("visit_id", "label", "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact train and test rows per class."""
    rows = build_feature_rows(spark, data_dir)
    counts = sampling.class_counts(rows)
    return sampling.split_class_counts(spark, counts, sampling.stratified_test_quotas(counts))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted scaler: train rows, population deviation and divisor per numeric feature."""
    return prepare_training(spark, data_dir).scaler.to_frame(spark)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features divided by the train-row divisors, for train and test rows."""
    t = prepare_training(spark, data_dir)
    return t.scaler.transform(t.rows).select("visit_id", "split", *models.SCALED)


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows balanced to the smaller class, without replacement."""
    t = prepare_training(spark, data_dir)
    return sampling.undersample(t.train).select("visit_id", "label")


# ---------------------------------------------------------------- models

#: Calls whose feature vectors a task reads in each step of a fit.
FIT_ROWS = 1 << 18


def fitting_matrix(t: Training, rows: DataFrame) -> DataFrame:
    """Feature vectors and labels of the rows, dealt out evenly.

    Feature rows take a few bytes each in their files, so a file's part holds millions
    of them, and their vectors are many times larger.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, t.scaler.train_rows // FIT_ROWS + 1)
    dealt = rows.select("visit_id", "label", *t.vocab.sizes, *t.scaler.std_pop).repartition(tasks, "visit_id")
    return models.model_matrix(dealt, t.vocab, t.scaler).select("features", "label")


def _fit(t: Training, rows: DataFrame) -> FittedLogistic:
    matrix = fitting_matrix(t, rows).cache()
    try:
        return models.fit_logistic(matrix, t.vocab, t.scaler)
    finally:
        matrix.unpersist()


def fit_baseline(t: Training) -> FittedLogistic:
    return _fit(t, t.train)


def fit_balanced(t: Training) -> FittedLogistic:
    return _fit(t, sampling.undersample(t.train))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline logistic regression coefficients (scaled feature units)."""
    t = prepare_training(spark, data_dir)
    return fit_baseline(t).scaled.to_frame(spark)


def fit_logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersampled logistic regression coefficients (scaled feature units): the schedule's model."""
    t = prepare_training(spark, data_dir)
    return fit_balanced(t).scaled.to_frame(spark)


def _evaluate_linear(t: Training, model: LinearModel, name: str) -> DataFrame:
    predicted = metrics.predict(models.score(t.rows, model))
    return metrics.evaluate(predicted, ["split"]).select(
        F.lit(name).alias("model"), "split", "rows", "accuracy", "recall_reached", "recall_missed")


def train_models(spark: SparkSession, data_dir: str) -> tuple[Training, FittedLogistic, FittedLogistic]:
    """Fit both logistic models and save vocabulary, scaler and coefficients."""
    t = prepare_training(spark, data_dir)
    return t, *fit_and_save(t, run_folder(spark, data_dir, "models"))


def fit_and_save(t: Training, folder: str) -> tuple[FittedLogistic, FittedLogistic]:
    """Fit the baseline and the undersampled model; save them with their vocabulary and scaler."""
    spark, base, balanced = t.rows.sparkSession, fit_baseline(t), fit_balanced(t)
    overwrite_table(t.vocab.table, f"{folder}/vocabulary", read_back=False)
    overwrite_table(t.scaler.to_frame(spark), f"{folder}/scaler", read_back=False)
    overwrite_table(base.scaled.to_frame(spark), f"{folder}/logistic", read_back=False)
    overwrite_table(balanced.scaled.to_frame(spark), f"{folder}/logistic_balanced", read_back=False)
    overwrite_table(balanced.raw.to_frame(spark), f"{folder}/logistic_balanced_raw", read_back=False)
    return base, balanced


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class recall of both logistic models on train and test rows."""
    t, base, balanced = train_models(spark, data_dir)
    return _evaluate_linear(t, base.raw, "logistic").unionByName(
        _evaluate_linear(t, balanced.raw, "logistic_balanced"))


# Categorical and numeric columns of each feature set that is compared.
_PAST = ["activity_minute", "prior_visits", "prior_success_rate"]
FEATURE_SETS = {
    "own_outcome": (features.CATEGORICAL_FEATURES, features.NUMERIC_FEATURES),
    "leak_free": (features.CATEGORICAL_FEATURES, _PAST),
    "leak_free_extended": ([*features.CATEGORICAL_FEATURES, "month"], [*_PAST, "rep_prior_success_rate"]),
}


def build_leak_free_features(spark: SparkSession, data_dir: str, calls: DataFrame | None = None) -> DataFrame:
    """Write the feature table of ``calls``, by default the log's current ones, whose statistics know each call's past only."""
    rows = features.build_leak_free_features(_calls(spark, data_dir) if calls is None else calls)
    return overwrite_table(rows, run_folder(spark, data_dir, "leak_free_features"))


def evaluate_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logistic models on features with and without the calls' own outcomes, on the same split."""
    calls = stored(_calls(spark, data_dir).select("visit_id", "contact_id", "contact_name", "rep", "specialty", "product",
                                                  "visit_date_raw", "activity_time", "outcome"), "current_calls")
    own = build_feature_rows(spark, data_dir, calls=calls).select("visit_id", "n_visits", "success_rate")
    rows = build_leak_free_features(spark, data_dir, calls).join(own, "visit_id")
    split = write_split(rows, run_folder(spark, data_dir, "split"))
    results = []
    for name, (categorical, numeric) in FEATURE_SETS.items():
        t = fit_encoders(split, categorical, numeric)
        base, balanced = fit_and_save(t, run_folder(spark, data_dir, f"models_{name}"))
        results += [_evaluate_linear(t, m.raw, model).select(F.lit(name).alias("features"), "*")
                    for model, m in (("logistic", base), ("logistic_balanced", balanced))]
    return reduce(DataFrame.unionByName, results)


def _mlp(t: Training) -> NeuralModel:
    return neural.fit(t.train, t.vocab, t.scaler)


def _evaluate_mlp(t: Training, mlp: NeuralModel) -> DataFrame:
    scored = neural.score(t.rows, mlp, t.vocab, t.scaler)
    return metrics.evaluate(metrics.predict(scored), ["split"]).select(
        F.lit("mlp").alias("model"), "split", "rows", "accuracy", "recall_reached", "recall_missed")


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the small neural classifier."""
    t = prepare_training(spark, data_dir)
    return _evaluate_mlp(t, _mlp(t))


def mlp_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per optimizer step and the mean of the last five steps (divisor 5)."""
    t = prepare_training(spark, data_dir)
    history = _mlp(t).losses
    losses = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(history)], "step int, loss double")
    # One row per optimizer step, bounded by the iteration limit.
    last5 = Window.orderBy("step").rowsBetween(-4, 0)
    return losses.withColumn("avg_last5", F.sum("loss").over(last5) / F.lit(5.0))


# Order in which models win ties when choosing.
MODEL_PREFERENCE = ["logistic_balanced", "logistic", "mlp"]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three models side by side; the one with the best test recall of connected calls is chosen."""
    t, base, balanced = train_models(spark, data_dir)
    parts = [_evaluate_linear(t, base.raw, "logistic"),
             _evaluate_linear(t, balanced.raw, "logistic_balanced"),
             _evaluate_mlp(t, _mlp(t))]
    table = reduce(DataFrame.unionByName, parts).cache()
    test = {r["model"]: r["recall_reached"] for r in table.where(F.col("split") == "test").collect()}
    best = sorted(MODEL_PREFERENCE, key=lambda m: (-(test.get(m) if test.get(m) is not None else -1.0),
                                                   MODEL_PREFERENCE.index(m)))[0]
    return table.withColumn("chosen", F.col("model") == F.lit(best))


# ---------------------------------------------------------------- fixed model

def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-model probability of every current call with a usable date and minute."""
    from reachgrid.operators.calendar_ops import with_calendar

    calls = with_calendar(features.with_contact_stats(_calls(spark, data_dir)))
    calls = calls.where(F.col("visit_date").isNotNull() & F.col("activity_minute").isNotNull())
    return models.score(calls, fixed_model(spark, data_dir)).select("visit_id", "logit", "probability")


def _fixed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = build_feature_rows(spark, data_dir)
    return metrics.predict(models.score(rows, fixed_model(spark, data_dir)))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-model class of each feature row: connected when probability > 0.5."""
    return _fixed_predictions(spark, data_dir).select("visit_id", "label", "probability", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted class of the fixed model over the feature rows."""
    return metrics.confusion_matrix(_fixed_predictions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-model accuracy and per-class recall over the feature rows."""
    return metrics.evaluate(_fixed_predictions(spark, data_dir)).select(
        "rows", "correct", "accuracy", "recall_reached", "recall_missed")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bands of the fixed model's probability: calls expected to connect against those that did.

    The contact statistics know each call's past only, so no outcome explains itself.
    """
    rows = build_leak_free_features(spark, data_dir).withColumnsRenamed({"prior_visits": "n_visits", "prior_success_rate": "success_rate"})
    tenth = F.floor(F.round("probability", 9).cast("decimal(10,9)") * 10).cast("int")
    bands = models.score(rows, fixed_model(spark, data_dir)).groupBy(F.least(tenth, F.lit(9)).alias("band")).agg(
        F.count("*").alias("n"), F.sum("probability").alias("expected"), F.count_if(F.col("label") == 1.0).alias("hits"))
    return spark.range(10).select(F.col("id").cast("int").alias("band")).join(F.broadcast(bands), "band", "left").select(
        "band", F.coalesce("n", F.lit(0)).cast("long").alias("calls"), F.coalesce("expected", F.lit(0.0)).alias("expected_reached"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("reached"), (F.col("expected") / F.col("n")).alias("mean_probability"),
        (F.col("hits") / F.col("n")).alias("reach_rate"))


# DuckDB statements of the fixed-model queries (bodies over ``dated`` / ``feat``).
_FIXED_FEATURE_PREDICTIONS = ("SELECT visit_id, label, probability, "
                              "CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM "
                              "(SELECT visit_id, label, 1.0 / (1.0 + exp(-logit)) AS probability FROM "
                              + models.FIXED_LOGIT_SQL.format(rows="feat") + " s) p")

PREDICT_PROBABILITY_SQL = f"""WITH {features._STATS_SQL},
rows_ AS (SELECT d.*, s.n_visits, s.successes / s.n_visits AS success_rate FROM dated d JOIN stats s USING (contact_name)
  WHERE d.visit_date IS NOT NULL AND d.activity_minute IS NOT NULL)
SELECT visit_id, logit, 1.0 / (1.0 + exp(-logit)) AS probability FROM {models.FIXED_LOGIT_SQL.format(rows="rows_")} x"""

PREDICT_LABELS_SQL = _FIXED_FEATURE_PREDICTIONS

CONFUSION_MATRIX_SQL = f"""WITH p AS ({_FIXED_FEATURE_PREDICTIONS}),
cells AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) t(label, prediction))
SELECT c.label, c.prediction, count(p.visit_id) AS rows
FROM cells c LEFT JOIN p ON p.label = c.label AND p.prediction = c.prediction GROUP BY 1, 2"""

ACCURACY_SQL = f"""WITH p AS ({_FIXED_FEATURE_PREDICTIONS})
SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct,
  count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE label = 1.0) > 0 THEN
    count(*) FILTER (WHERE label = prediction AND label = 1.0) / count(*) FILTER (WHERE label = 1.0) END AS recall_reached,
  CASE WHEN count(*) FILTER (WHERE label = 0.0) > 0 THEN
    count(*) FILTER (WHERE label = prediction AND label = 0.0) / count(*) FILTER (WHERE label = 0.0) END AS recall_missed
FROM p"""
