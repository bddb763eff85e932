"""Ingestion of raw transaction and identity files into typed, de-duplicated tables.

Files are CSV with a header or Parquet. Columns are taken by name and cast to the
fixed schema (no inference); a file lacking a required column fails naming it.
Rows breaking the rules go to a quarantine table with their reasons; re-delivered
copies (same TransactionID) are kept once. Outputs are written once per input
content, so a rerun, also after a stop, yields the same table and never doubles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.sources.schemas import IDENTITY, IDENTITY_REQUIRED, TRANSACTIONS, TRANSACTIONS_REQUIRED
from cardrisk.session import run_key
from cardrisk.sources.sinks import input_signature, write_table_once


class MissingColumnsError(ValueError):
    """An input file lacks columns the job requires."""


def read_raw(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV (header, all text) or Parquet as stored.

    With `multi_line`, CSV values may hold line breaks; a file then can't be split over tasks.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path, multiLine=multi_line)
    return spark.read.parquet(path)


def require_columns(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; absent optional ones become null.

    `unreadable` lists the columns whose text is there but is no value of their type.
    """
    cols, unreadable = [], []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f"`{f.name}`")
            if df.schema[f.name].dataType != f.dataType:
                given = F.trim(c.cast("string"))
                c = c.try_cast(f.dataType)
                unreadable.append(F.when((given != "") & c.isNull(), F.lit(f.name)))
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    names = F.array_compact(F.array(*unreadable)) if unreadable else F.array()
    return df.select(*cols, names.cast("array<string>").alias("unreadable"))


TRANSACTION_NOT_NULL = ["TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "ProductCD", "card1"]


def transaction_reasons() -> F.Column:
    checks = [(f"null_{c}", F.col(c).isNull()) for c in TRANSACTION_NOT_NULL]
    checks += [
        ("invalid_isFraud", ~F.col("isFraud").isin(0, 1)),
        ("negative_TransactionAmt", F.col("TransactionAmt") < 0),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks]),
        lambda x: x.isNotNull(),
    )


def split_valid(df: DataFrame, reasons: F.Column) -> tuple[DataFrame, DataFrame]:
    """Rows without a fault, and the others with their reasons.

    An unreadable value in a required column is named by that column's own reason.
    """
    optional = F.filter("unreadable", lambda c: ~F.array_contains(reasons, F.concat(F.lit("null_"), c)))
    all_reasons = F.concat(reasons, F.transform(optional, lambda c: F.concat(F.lit("unreadable_"), c)))
    tagged = df.withColumn("reasons", all_reasons).drop("unreadable")
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = tagged.filter(F.size("reasons") > 0)
    return valid, quarantine


def ingest_transactions(
    spark: SparkSession, path: str, out_base: str, fmt: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed transactions once per TransactionID, and the quarantined rows."""
    raw = read_raw(spark, path, fmt)
    require_columns(raw, TRANSACTIONS_REQUIRED)
    valid, quarantine = split_valid(conform(raw, TRANSACTIONS), transaction_reasons())
    key = input_signature(spark, [path])
    base = f"{out_base.rstrip('/')}/{run_key(key)}"
    table = write_table_once(spark, valid.dropDuplicates(["TransactionID"]), f"{base}/transactions")
    bad = write_table_once(spark, quarantine, f"{base}/quarantine")
    return table, bad


def ingest_identity(
    spark: SparkSession, path: str, out_base: str, fmt: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed identity rows once per TransactionID (orphans kept), and the quarantined rows."""
    raw = read_raw(spark, path, fmt)
    require_columns(raw, IDENTITY_REQUIRED)
    reasons = F.filter(
        F.array(F.when(F.col("TransactionID").isNull(), F.lit("null_TransactionID"))),
        lambda x: x.isNotNull(),
    )
    valid, quarantine = split_valid(conform(raw, IDENTITY), reasons)
    key = input_signature(spark, [path])
    base = f"{out_base.rstrip('/')}/{run_key(key)}"
    table = write_table_once(spark, valid.dropDuplicates(["TransactionID"]), f"{base}/identity")
    bad = write_table_once(spark, quarantine, f"{base}/quarantine")
    return table, bad
