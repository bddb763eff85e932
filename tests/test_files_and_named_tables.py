"""Named tables with required columns, payload files with answer files, and downloaded folders."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import types as T
from cardrisk.plans import ingestion
from cardrisk.sources.named_tables import append_rows, open_table

SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("label", T.StringType(), False)])


def test_named_table_takes_only_complete_new_rows(spark, tmp_path):
    assert open_table(spark, "labels_for_test", SCHEMA, str(tmp_path)).collect() == []
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, label string")
    assert append_rows(spark, "labels_for_test", rows, ["id"]) == 2
    with pytest.raises(ValueError, match="label"):
        append_rows(spark, "labels_for_test", rows.selectExpr("id + 5 AS id", "nullif(label, 'a') AS label"), ["id"])
    assert append_rows(spark, "labels_for_test", rows, ["id"]) == 0
    spark.sql("DROP TABLE labels_for_test")
    assert sorted(map(tuple, open_table(spark, "labels_for_test", SCHEMA, str(tmp_path)).collect())) == [(1, "a"), (2, "b")]
    spark.sql("DROP TABLE labels_for_test")


def test_a_downloaded_folder_is_taken_whole(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw/train_transaction.csv.*train_identity.csv"):
        ingestion.load_data_folder(spark, str(tmp_path))
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "train_identity.csv").write_text("DeviceInfo\nwrong folder\n")
    (tmp_path / "train_identity.csv").write_text('extra,DeviceInfo\n1,"a, ""b""\nc"\n2,\n3," "\n')
    (tmp_path / "train_transaction.csv").write_text("isFraud,card1\n0,5\n1,\n")
    got = {tuple(r) for r in ingestion.load_data_folder(spark, str(tmp_path)).collect()}
    assert got == {("identity", "DeviceInfo", 3, 2), ("transactions", "card1", 2, 1), ("transactions", "isFraud", 2, 2)}
