"""Physical plans keep the properties large tables need."""

from __future__ import annotations

import re

import pytest

from cardrisk.operators import models
from cardrisk.operators.features import SERVING_FEATURES
from cardrisk.plans import evaluation, features, patterns, reports, training
from cardrisk.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequence_windows_are_split_by_time_block(spark, small_dir):
    plan = _plan(patterns.prev_txn_gap(spark, small_dir))
    assert "__blk" in plan
    for line in plan.splitlines():
        if "Window [" in line and "lag(" in line and "TransactionDT" in line:
            assert "__blk" in line, line


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = reports.fraud_by_product(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<isFraud:int,ProductCD:string>" in plan


def test_segment_aggregates_are_partial(spark, small_dir):
    plan = _plan(reports.segment_risk_report(spark, small_dir))
    assert "partial_count" in plan


def test_column_profile_reads_each_column_alone_and_copies_no_row(spark, small_dir):
    plan = _plan(reports.column_profile(spark, small_dir))
    assert "Expand" not in plan
    assert "ReadSchema: struct<TransactionID:bigint>" in plan and "ReadSchema: struct<ProductCD:string>" in plan


SORTING_JOBS = {
    "prev_txn_gap": (patterns.prev_txn_gap, "transactions"),
    "region_changes": (patterns.region_changes, "transactions"),
    "feature_frame": (features.feature_frame, "transactions"),
    "review_capacity_plan": (evaluation.review_capacity_plan, "model_scores"),
    "review_rate_pivot": (evaluation.review_rate_pivot, "model_scores"),
}


@pytest.mark.parametrize("name", SORTING_JOBS)
def test_rows_to_sort_go_to_more_tasks_as_the_table_grows(spark, small_dir, monkeypatch, name):
    job, table = SORTING_JOBS[name]
    monkeypatch.setattr(tables, "TASK_BYTES", 500)
    tasks = tables.tasks_for(spark, small_dir, table)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = re.findall(r"Exchange hashpartitioning\(.*?(\d+)\), REPARTITION_BY_NUM", _plan(job(spark, small_dir)))
    assert dealt and set(dealt) == {str(tasks)}


def test_features_are_not_joined_back_to_their_rows(spark, small_dir):
    assert "hashpartitioning(TransactionID" not in _plan(features.feature_frame(spark, small_dir))


def test_large_regression_deals_its_rows_once(spark, small_dir, monkeypatch):
    seen = []

    class Estimator:
        def fit(self, train):
            seen.append(train._jdf.queryExecution().analyzed().toString())

    monkeypatch.setattr(models, "MOST_ROWS", 100)
    monkeypatch.setattr(models, "logreg_estimator", lambda *_, **__: Estimator())
    models.fit(models.LOGREG, training.feature_table(spark, small_dir), SERVING_FEATURES)
    assert "Aggregate" in seen[0] and "Repartition" not in seen[0]
