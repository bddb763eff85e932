"""The review list, incremental score loads and the walk-forward test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import backtest, loads, models
from cardrisk.plans.patterns import card_statistics
from cardrisk.plans.training import ensure_bundle
from cardrisk.sources.tables import transactions


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return models.load_bundle(spark, ensure_bundle(spark, small_dir))


def test_periods_are_cut_exactly(spark):
    times = spark.createDataFrame([(t,) for t in [10, 19, 20, 29, 30, 39, 40]], "TransactionDT long")
    got = {r.TransactionDT: r.period for r in backtest.with_period(times, 3).collect()}
    assert got == {10: 0, 19: 0, 20: 1, 29: 1, 30: 2, 39: 2, 40: 2}
    same = times.where("TransactionDT = 10")
    assert [r.period for r in backtest.with_period(same, 3).collect()] == [2]
    assert backtest.period_sizes(backtest.with_period(times.where("false"), 3).withColumn("isFraud", F.lit(0))) == []


def test_a_period_without_both_classes_in_its_past_is_left_out():
    sizes = [{"period": p, "rows": 10, "fraud": f} for p, f in [(0, 0), (1, 3), (3, 0)]]
    assert [s["period"] for s in backtest.periods_to_test(sizes)] == [3]


def test_scores_of_a_period_ignore_its_own_labels(spark, small_dir):
    tx = backtest.with_period(transactions(spark, small_dir), 3)
    changed = tx.withColumn("isFraud", F.when(F.col("period") >= 1, 1 - F.col("isFraud")).otherwise(F.col("isFraud")))
    forest = {"num_trees": 5, "max_depth": 4, "min_leaf": 20}
    one, other = (backtest.score_period(t, 1, **forest) for t in (tx, changed))
    assert sorted(r.score for r in one.collect()) == sorted(r.score for r in other.collect())

    sizes = backtest.period_sizes(tx)
    row = backtest.period_metrics(spark, sizes, [one], 0.5).first()
    assert (row.train_rows, row.test_rows, row.test_fraud_rows) == (sizes[0]["rows"], sizes[1]["rows"], sizes[1]["fraud"])
    assert 0 <= row.roc_auc <= 1
    assert backtest.period_metrics(spark, sizes, [], 0.5).count() == 0
