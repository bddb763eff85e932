"""Ingestion and approximate-statistics jobs over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import approx
from cardrisk.session import work_path
from cardrisk.sources import ingest
from cardrisk.sources.sinks import exists
from cardrisk.sources.tables import (
    CANDIDATE_COLUMNS,
    candidate_columns,
    identity,
    resolve_folder,
    table_path,
    transactions,
)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated transactions table (rejected rows quarantined)."""
    table, _ = ingest.ingest_transactions(
        spark, table_path(data_dir, "transactions"), work_path(spark, "ingested")
    )
    return table


def ingest_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated identity table (rejected rows quarantined)."""
    table, _ = ingest.ingest_identity(
        spark, table_path(data_dir, "identity"), work_path(spark, "ingested")
    )
    return table


# Downloaded source files and the columns of interest in them.
SOURCE_FILES = {
    "transactions": ("train_transaction.csv", CANDIDATE_COLUMNS),
    "identity": ("train_identity.csv", ["DeviceType", "DeviceInfo"]),
}


def load_data_folder(spark: SparkSession, base: str) -> DataFrame:
    """Which analysis columns the two source files of a downloaded folder hold, and how well filled.

    Both files are taken from `<base>/raw` or both from `base`. Values may hold line breaks, so
    each file is read by one task.
    """
    files = [name for name, _ in SOURCE_FILES.values()]
    folder = resolve_folder(spark, base, files)
    if folder is None:
        missing = [f"{place}/{name}" for place in (f"{base}/raw", base) for name in files if not exists(spark, f"{place}/{name}")]
        raise FileNotFoundError(f"missing source files: {', '.join(missing)}")
    reports = []
    for table, (name, columns) in SOURCE_FILES.items():
        rows = candidate_columns(ingest.read_raw(spark, f"{folder}/{name}", multi_line=True), columns)
        filled = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c) != "").alias("filled_count")) for c in rows.columns]
        counts = rows.agg(F.count("*").alias("row_count"), F.array(*filled).alias("columns"))
        if filled:
            reports.append(counts.select(F.lit(table).alias("table_name"), "row_count", F.explode("columns").alias("c")))
    return reduce(DataFrame.unionByName, reports).select("table_name", "c.column_name", "row_count", "c.filled_count")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount percentiles within a 0.1% rank error."""
    return approx.approx_amount_quantiles(transactions(spark, data_dir, ["TransactionAmt"]))


def approx_shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cards per device key, for shared-device screening."""
    return approx.approx_shared_devices(
        transactions(spark, data_dir, ["card1"]), identity(spark, data_dir, ["DeviceType", "DeviceInfo"])
    )


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cards overall and per product segment."""
    return approx.approx_customer_count(transactions(spark, data_dir, ["ProductCD", "card1"]))


# ---- reference SQL (DuckDB) -----------------------------------------------------------

INGEST_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM transactions
WHERE TransactionID IS NOT NULL AND isFraud IN (0, 1) AND TransactionDT IS NOT NULL
  AND TransactionAmt IS NOT NULL AND TransactionAmt >= 0 AND ProductCD IS NOT NULL
  AND card1 IS NOT NULL
"""

INGEST_IDENTITY_SQL = """
SELECT DISTINCT * FROM identity WHERE TransactionID IS NOT NULL
"""
