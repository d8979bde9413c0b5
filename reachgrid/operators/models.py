"""Linear "will the call connect" models: scaling, MLlib fits and additive scoring.

A linear model over one-hot blocks is additive: its logit is an intercept plus
one weight per categorical value plus numeric weights times raw values.  Both
the fixed model table and fitted MLlib models are held in that form
(``LinearModel``), so every scorer is a join and a native expression, and the
schedule can split a logit into a per-call part and a per-slot part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.operators.encoding import Vocabulary, feature_vectors, look_up
from reachgrid.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from reachgrid.sources.tables import stored

# No limit on optimizer steps: a fit ends when it has converged.
UNTIL_CONVERGED = 2**31 - 1


@dataclass
class LinearModel:
    """Additive logit: intercept + numeric weights x raw values + one weight per category.

    Category weights are a table (feature, category, weight), since reps grow
    with the log; ``sizes`` holds the number of categories of each feature.
    """

    intercept: float
    numeric: dict[str, float]
    categories: DataFrame
    sizes: dict[str, int]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """All weights as (feature, category, weight) rows."""
        single = [("intercept", None, self.intercept)] + [(f, None, w) for f, w in self.numeric.items()]
        return spark.createDataFrame(single, "feature string, category string, weight double").unionByName(
            self.categories.select("feature", "category", "weight"))

    def with_sum(self, rows: DataFrame, name: str, features: Sequence[str], start: float = 0.0) -> DataFrame:
        """Add ``name``: ``start`` plus what ``features`` add to the logit.

        Null or unlisted categories add 0; features that the model lacks do too.
        """
        total, used = F.lit(0.0), []
        for f in features:
            if f in self.numeric:
                total = total + F.lit(self.numeric[f]) * F.col(f).cast("double")
            elif self.sizes.get(f):
                used.append(f"_{f}_weight")
                rows = look_up(rows, self.categories, self.sizes, f, "weight", used[-1])
                total = total + F.coalesce(F.col(used[-1]), F.lit(0.0))
        return rows.withColumn(name, F.lit(start) + total).drop(*used)


def load_linear_model(weights: DataFrame) -> LinearModel:
    """Read a (feature, category, weight) table; only the weights without a category are collected."""
    single = {r["feature"]: float(r["weight"]) for r in weights.where(F.col("category").isNull()).collect()}
    categories = weights.where(F.col("category").isNotNull())
    sizes = {r["feature"]: r["count"] for r in categories.groupBy("feature").count().collect()}
    return LinearModel(single.get("intercept", 0.0), {f: single[f] for f in NUMERIC_FEATURES if f in single},
                       categories, {f: sizes[f] for f in CATEGORICAL_FEATURES if f in sizes})


def sigmoid(logit: Column) -> Column:
    """1 / (1 + exp(-logit))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def score(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``logit`` and ``probability`` from the row's own features."""
    features = [f for f in [*model.sizes, *model.numeric] if f in df.columns]
    return model.with_sum(df, "logit", features, model.intercept).withColumn("probability", sigmoid(F.col("logit")))


# ---------------------------------------------------------------- scaling

@dataclass(frozen=True)
class Scaler:
    """Divide-only scaler fitted on train rows: population standard deviation, 1 when constant."""

    train_rows: int
    std_pop: dict[str, float]

    @property
    def divisors(self) -> dict[str, float]:
        return {f: (s if s and not math.isnan(s) and s != 0.0 else 1.0) for f, s in self.std_pop.items()}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.train_rows, s, self.divisors[f]) for f, s in self.std_pop.items()]
        return spark.createDataFrame(rows, "feature string, train_rows long, std_pop double, divisor double")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_scaled`` for each numeric feature."""
        return df.withColumns({f"{f}_scaled": F.col(f).cast("double") / F.lit(d) for f, d in self.divisors.items()})


def fit_scaler(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> Scaler:
    """Population standard deviation of each numeric feature over the train rows."""
    r = train.agg(F.count("*").alias("_n"), *[F.stddev_pop(F.col(f).cast("double")).alias(f) for f in numeric]).first()
    return Scaler(int(r["_n"]), {f: (float(r[f]) if r[f] is not None else 0.0) for f in numeric})


# ---------------------------------------------------------------- fitting

SCALED = [f"{f}_scaled" for f in NUMERIC_FEATURES]


def model_matrix(rows: DataFrame, vocab: Vocabulary, scaler: Scaler) -> DataFrame:
    """Rows with the scaled ``features`` vector (one-hot blocks, then scaled numerics)."""
    return feature_vectors(scaler.transform(rows), vocab, [f"{f}_scaled" for f in scaler.std_pop])


@dataclass
class FittedLogistic:
    """A fitted L2 logistic regression in both scaled and raw feature units."""

    scaled: LinearModel
    raw: LinearModel
    rows: int
    iterations: int


def fit_logistic(matrix: DataFrame, vocab: Vocabulary, scaler: Scaler, c: float = 1.0,
                 max_iter: int = UNTIL_CONVERGED, tol: float = 1e-7) -> FittedLogistic:
    """Minimise sum of log-loss + ||w||^2 / (2C), intercept unpenalised.

    MLlib minimises the mean loss + regParam/2 ||w||^2, so regParam = 1/(C n);
    standardisation is off because features are already scaled as specified.
    """
    n = matrix.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial",
                            regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    fitted = lr.fit(matrix)
    weights, width, spark = fitted.coefficients.toArray(), vocab.width, matrix.sparkSession
    indicators = spark.createDataFrame(pd.DataFrame({"position": np.arange(width, dtype=np.int32), "weight": weights[:width]}))
    categories = stored(vocab.table.join(indicators, "position").select("feature", "category", "weight"), "weights")
    numeric = {f: float(w) for f, w in zip(scaler.std_pop, weights[width:], strict=True)}
    raw = {f: w / scaler.divisors[f] for f, w in numeric.items()}
    intercept = float(fitted.intercept)
    return FittedLogistic(LinearModel(intercept, numeric, categories, vocab.sizes), LinearModel(intercept, raw, categories, vocab.sizes),
                          n, fitted.summary.totalIterations)


# DuckDB text of the fixed model's logit over a relation ``{rows}`` carrying
# week_day, specialty, product, activity_minute, n_visits and success_rate.
FIXED_LOGIT_SQL = """(SELECT r.*,
    (SELECT weight FROM model_weights WHERE feature = 'intercept')
    + coalesce(wd.weight, 0.0) + coalesce(ws.weight, 0.0) + coalesce(wp.weight, 0.0)
    + (SELECT weight FROM model_weights WHERE feature = 'activity_minute') * r.activity_minute
    + (SELECT weight FROM model_weights WHERE feature = 'n_visits') * r.n_visits
    + (SELECT weight FROM model_weights WHERE feature = 'success_rate') * r.success_rate AS logit
  FROM {rows} r
  LEFT JOIN model_weights wd ON wd.feature = 'week_day' AND wd.category = r.week_day
  LEFT JOIN model_weights ws ON ws.feature = 'specialty' AND ws.category = r.specialty
  LEFT JOIN model_weights wp ON wp.feature = 'product' AND wp.category = r.product)"""
