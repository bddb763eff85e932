"""Tables stored in buckets of TransactionID join without a shuffle, in later sessions too."""

from __future__ import annotations

import pytest

from cardrisk.operators.patterns import enrich_identity
from cardrisk.sources import tables
from cardrisk.sources.tables import identity, transactions


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_transactions_and_identity_join_without_a_shuffle(spark, small_dir, no_broadcast):
    for session in (spark, spark.newSession()):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = enrich_identity(transactions(session, small_dir), identity(session, small_dir, ["DeviceType", "DeviceInfo"]))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == transactions(session, small_dir).count()


def test_a_finished_table_is_found_by_a_catalog_that_does_not_know_it(spark, small_dir):
    stored = sorted(map(tuple, transactions(spark, small_dir).collect()), key=str)
    for table in spark.catalog.listTables(pattern="cardrisk_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert sorted(map(tuple, transactions(spark, small_dir).collect()), key=str) == stored


def test_a_bucket_of_a_large_table_fits_one_task(spark, small_dir, monkeypatch):
    rows = transactions(spark, small_dir).count()
    monkeypatch.setattr(tables, "stored_bytes", lambda *_: 600 << 20)
    stored = transactions(spark, small_dir)
    plan = stored.groupBy("TransactionID").count()._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 38 out of 38" in plan and stored.count() == rows
