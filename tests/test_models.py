"""Model jobs: held-out quality, determinism, and the laws of their reports."""

from __future__ import annotations

import math

import pytest

from cardrisk.operators import evaluate, models
from cardrisk.operators.features import SERVING_FEATURES
from cardrisk.plans import training
from pyspark.sql import functions as F


def _auc(spark, scores):
    scored = scores.select(F.lit("m").alias("model_name"), F.col("fraud_score").alias("score"),
                           F.col("isFraud").alias("label"))
    return evaluate.roc_auc(scored, ["model_name"]).first().roc_auc


@pytest.fixture(scope="module")
def data_dir(medium_dir):
    return medium_dir


def test_logistic_regression_held_out_and_repeatable(spark, data_dir):
    a = training.train_logistic_regression(spark, data_dir)
    frame = training.feature_table(spark, data_dir)
    val_ids = frame.filter("split = 'validation'").select("TransactionID")
    assert a.count() == val_ids.count() == a.select("TransactionID").distinct().count()
    assert _auc(spark, a) > 0.6
    b = training.train_logistic_regression(spark, data_dir)
    diff = a.alias("a").join(b.alias("b"), "TransactionID").select(
        F.max(F.abs(F.col("a.fraud_score") - F.col("b.fraud_score")))
    ).first()[0]
    assert diff <= 1e-6


def test_random_forest_held_out(spark, data_dir):
    scores = training.train_random_forest(spark, data_dir)
    assert _auc(spark, scores) > 0.6
    assert scores.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_coefficients(spark, data_dir):
    rows = training.logreg_coefficients(spark, data_dir).orderBy("rank").collect()
    assert len(rows) == 8
    assert all(math.isclose(r.abs_coefficient, abs(r.coefficient)) for r in rows)
    assert [r.abs_coefficient for r in rows] == sorted((r.abs_coefficient for r in rows), reverse=True)


def test_compare_models_laws(spark, data_dir):
    rows = training.compare_models(spark, data_dir).collect()
    for model in ("logistic_regression", "random_forest"):
        mine = sorted((r for r in rows if r.model_name == model), key=lambda r: r.threshold)
        assert [r.threshold for r in mine] == [0.3, 0.5, 0.7]
        rates = [r.manual_review_rate_pct for r in mine]
        assert rates == sorted(rates, reverse=True)
        assert len({r.roc_auc for r in mine}) == 1 and mine[0].roc_auc > 0.5


def test_experiments(spark, data_dir):
    counts = {r.variant: r.feature_count for r in training.count_feature_experiment(spark, data_dir).collect()}
    assert counts == {"base": 8, "with_count": 9}
    rows = {r.metric: r for r in training.behavioral_feature_experiment(spark, data_dir).collect()}
    assert set(rows) == {"precision", "recall", "f1", "roc_auc"}
    assert all(math.isclose(r.delta, r.after - r.before, abs_tol=1e-12) for r in rows.values())


def test_served_model(spark, data_dir):
    row = training.train_fraud_model(spark, data_dir).first()
    frame = training.feature_table(spark, data_dir)
    assert row.train_rows + row.validation_rows == frame.count()
    assert row.threshold == 0.7 and row.roc_auc > 0.5
    again = training.train_fraud_model(spark, data_dir).first()
    assert again == row


def _scores(model, frame):
    return models.validation_scores(model, frame).orderBy("TransactionID").toPandas().fraud_score


def test_counted_rows_train_like_single_rows(spark, medium_dir, monkeypatch):
    frame = training.feature_table(spark, medium_dir)
    line = _scores(models.fit(models.LOGREG, frame, SERVING_FEATURES), frame)
    monkeypatch.setattr(models, "MOST_ROWS", 5_000)
    assert (line - _scores(models.fit(models.LOGREG, frame, SERVING_FEATURES), frame)).abs().max() < 1e-4
    forest = models.fit(models.FOREST, frame, SERVING_FEATURES)
    assert _auc(spark, models.validation_scores(forest, frame)) > 0.64
    # The saved model takes amounts as they are and bins them itself.
    assert set(SERVING_FEATURES) <= set(frame.columns) and len(forest.stages) == 3


def test_every_row_counts_in_full_however_many_are_equal(spark):
    rows = [(0.0, 0.0, 0.6)] * 5000 + [(1.0, 1.0, 3.0)] * 30 + [(1.0, 0.0, 0.6)]
    train = spark.createDataFrame(rows, "a double, label double, weight double")
    for size, expected in ((None, 3), (10, 500 + 30 + 1)):
        pieces = models.group_equal_rows(train, ["a"], size).toPandas()
        assert len(pieces) == expected
        assert pieces.weight.sum() == pytest.approx(sum(w for _, _, w in rows))
