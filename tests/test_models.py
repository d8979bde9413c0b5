"""Sampling counts, scaling, logistic fit optimality and metrics."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import HAND_LOG, call_rows, rows
from pyspark.sql import functions as F

from reachgrid.operators import encoding, features, models, profile
from reachgrid.operators.features import feature_rows_sql
from reachgrid.plans import training


def test_undersample_balances(spark, small_dir):
    kept = training.undersample(spark, small_dir)
    counts = [r["count"] for r in kept.groupBy("label").count().collect()]
    assert len(set(counts)) == 1
    assert kept.select("visit_id").distinct().count() == kept.count()


def test_scaler_fixture(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0.5), (2.0, 5.0, 0.5), (3.0, 5.0, 0.5)],
                               "activity_minute double, n_visits double, success_rate double")
    scaler = models.fit_scaler(df)
    out = [r["activity_minute_scaled"] for r in scaler.transform(df).orderBy("activity_minute").collect()]
    assert out == pytest.approx([1.224745, 2.449490, 3.674235], abs=1e-6)
    assert scaler.divisors["n_visits"] == 1.0


def test_logistic_fit_is_stationary(spark, small_dir):
    t = training.prepare_training(spark, small_dir)
    fitted = training.fit_baseline(t)
    matrix = models.model_matrix(t.train, t.vocab, t.scaler).select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in matrix])
    y = np.array([r["label"] for r in matrix])
    weights = {(r["feature"], r["category"]): r["weight"] for r in fitted.scaled.categories.collect()}
    names = [(r["feature"], r["category"]) for r in t.vocab.table.orderBy("position").collect()]
    w = np.array([weights[n] for n in names] + [fitted.scaled.numeric[f] for f in t.scaler.std_pop])
    b = fitted.scaled.intercept
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) + w
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-4 * len(y)
    assert abs(grad_b) < 1e-4 * len(y)


def test_vocabulary_of_many_reps(spark):
    made_up = spark.range(20_000).selectExpr("id as visit_id", "concat('rep ', id) as rep", "'S' as specialty", "'P' as product", "'Monday' as week_day")
    vocab = encoding.fit_vocabulary(made_up)
    assert vocab.sizes == {"rep": 20_000, "specialty": 1, "product": 1, "week_day": 7} and vocab.width == 20_009
    table = vocab.table.orderBy("position").collect()
    assert [r["position"] for r in table] == list(range(20_009))
    assert [r["category"] for r in table[:20_000]] == sorted(f"rep {i}" for i in range(20_000))
    assert [(r["feature"], r["index"]) for r in table[20_000:]] == [("specialty", 0), ("product", 0)] + [("week_day", i) for i in range(7)]

    weights = vocab.table.where("feature = 'rep'").selectExpr("feature", "category", "cast(index as double) as weight").unionByName(
        spark.createDataFrame([("intercept", None, 0.5)], "feature string, category string, weight double"))
    scored = models.score(made_up, models.load_linear_model(weights))
    assert "rep 1234" not in scored._jdf.queryExecution().optimizedPlan().toString()
    got = {r["rep"]: r["logit"] for r in scored.collect()}
    assert got == {r["category"]: r["index"] + 0.5 for r in table[:20_000]}


def test_busiest_contact_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        calls = spark.range(0, 60_000, 1, 8).selectExpr("id as visit_id", "if(id % 2 = 0, 'switchboard', concat('c', id)) as contact_name", "'reached' as outcome")
        joined = features.with_contact_stats(calls)
        assert joined.toPandas()["n_visits"].max() == 30_000
        joined.write.format("noop").mode("overwrite").save()
        executed = joined._jdf.queryExecution().executedPlan()
        joined._jdf.queryExecution().executedPlan().executeCollect()
        assert "skew=true" in executed.toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_leak_free_features_by_hand(spark):
    got = {r["visit_id"]: r for r in features.build_leak_free_features(call_rows(spark, HAND_LOG)).collect()}
    # In order of date: calls 1 and 6 (27 February), 2 (28 February), 3 and 4 (March), 5.
    past = {v: (r["prior_visits"], r["prior_success_rate"], r["rep_prior_calls"], r["rep_prior_success_rate"], r["month"]) for v, r in got.items()}
    assert past == {1: (0, 0.0, 0, 0.0, 2), 6: (0, 0.0, 0, 0.0, 2), 2: (1, 1.0, 1, 1.0, 2), 3: (2, 0.5, 1, 0.0, 3),
                    4: (0, 0.0, 2, 0.0, 3), 5: (1, 0.0, 2, 0.5, 3)}


def test_rep_and_month_rates_by_hand(spark):
    calls = call_rows(spark, HAND_LOG)
    assert rows(profile.rep_success_rates(calls)) == [("A", 3, 1, round(1 / 3, 6)), ("B", 3, 1, round(1 / 3, 6))]
    months = {r["month"]: tuple(r)[1:] for r in profile.month_of_year_effect(calls).collect()}
    assert len(months) == 12 and months[2] == (3, 1, 1 / 3) and months[3] == (3, 1, 1 / 3) and months[7] == (0, 0, None)


def test_evaluation_without_leakage(spark, small_dir):
    result = training.evaluate_without_leakage(spark, small_dir).collect()
    assert len({(r["features"], r["model"], r["split"]) for r in result}) == len(result) == 12
    assert len({(r["split"], r["rows"]) for r in result}) == 2
    assert all(0 <= r["accuracy"] <= 1 for r in result)


def test_calibration_covers_every_feature_row(spark, small_dir):
    bands = training.calibration_report(spark, small_dir).orderBy("band").collect()
    assert [r["band"] for r in bands] == list(range(10))
    assert sum(r["calls"] for r in bands) == training.build_features(spark, small_dir).count()
    assert all(r["band"] / 10 - 1e-9 <= r["mean_probability"] <= (r["band"] + 1) / 10 for r in bands if r["calls"])


def test_fits_read_few_rows_in_a_task(spark, small_dir, monkeypatch):
    t = training.prepare_training(spark, small_dir)
    monkeypatch.setattr(training, "FIT_ROWS", 50)
    matrix = training.fitting_matrix(t, t.train.coalesce(1))
    sizes = [r["count"] for r in matrix.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == t.scaler.train_rows
    assert max(sizes) < 2 * 50
