"""Card statistics that are kept current file by file, without reading the history again.

A store is a folder. Every transaction file adds a numbered part with two tables:

* `rows/part=<n>...`: its new transactions, in folders of neighbouring ids. A later file
  looks up its own ids there and reads only the folders that can hold them.
* `cards/part-<n>...`: count, fraud count, sum, squared deviations, largest amount and last
  time of every card in the part.

The statistics of all cards are those of the parts put together, which is exact for counts
and free of cancellation for deviations. After every `PARTS` files the parts so far are
merged into one table (`cards/upto-<n>...`), so readers never have many parts to combine.

A part counts from the moment its `cards` table is finished. A refresh that was stopped
before leaves the statistics as they were, and the next run does it again. Nothing is ever
deleted. One refresh may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.ingest import require_columns
from cardrisk.sources.sinks import exists, list_children

PARTS = 8
IDS_PER_FOLDER = 1_000_000
# Beyond this many folders of ids, a file is compared with all earlier ids.
MOST_FOLDERS = 1_000
COLUMNS = ["TransactionID", "card1", "isFraud", "TransactionAmt", "TransactionDT"]
ROWS_SCHEMA = (
    "TransactionID long, card1 long, isFraud int, TransactionAmt double, TransactionDT long, part string, id_block long"
)
CARDS_SCHEMA = (
    "card1 long, tx_count long, fraud_tx_count long, total_amount double, deviation double,"
    " max_amount double, last_dt long"
)


def _finished(spark: SparkSession, store: str, kind: str) -> dict[int, str]:
    """Finished card tables of a kind ('part' or 'upto'), by their number."""
    found = {}
    for path in list_children(spark, f"{store}/cards"):
        name = path.rsplit("/", 1)[-1].split("-")
        if name[0] == kind and exists(spark, f"{path}/_SUCCESS"):
            found[int(name[1])] = path
    return found


def _id_block() -> Column:
    return F.floor(F.col("TransactionID") / IDS_PER_FOLDER).cast("long")


def _read_rows(spark: SparkSession, store: str, parts: list[str]) -> DataFrame:
    paths = [f"{store}/rows/part={part}" for part in parts]
    return spark.read.schema(ROWS_SCHEMA).option("basePath", f"{store}/rows").parquet(*paths)


def _new_rows(spark: SparkSession, rows: DataFrame, store: str, earlier: list[str]) -> DataFrame:
    """Rows whose TransactionID no earlier part holds, each id once."""
    once = rows.select(*COLUMNS).dropDuplicates(["TransactionID"]).withColumn("id_block", _id_block())
    if not earlier:
        return once
    known = _read_rows(spark, store, earlier).select("TransactionID", "id_block")
    blocks = [r["id_block"] for r in once.select("id_block").distinct().limit(MOST_FOLDERS + 1).collect()]
    if len(blocks) <= MOST_FOLDERS:
        known = known.where(F.col("id_block").isin(blocks))
    return once.join(known, ["id_block", "TransactionID"], "left_anti")


def _card_moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("card1").agg(
        F.count("*").alias("tx_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_tx_count"),
        F.sum("TransactionAmt").alias("total_amount"),
        (F.var_pop("TransactionAmt") * F.count("*")).alias("deviation"),
        F.max("TransactionAmt").alias("max_amount"),
        F.max("TransactionDT").alias("last_dt"),
    )


def _combined(parts: DataFrame) -> DataFrame:
    """The moments of each card over all parts.

    Squared deviations add up to those within the parts and those of the parts' means from
    the mean of all. A card has at most one row per part, so the lists are short.
    """
    sums = parts.groupBy("card1").agg(
        *[F.sum(c).alias(c) for c in ("tx_count", "fraud_tx_count", "total_amount")],
        F.collect_list(F.struct("tx_count", "total_amount", "deviation")).alias("parts"),
        *[F.max(c).alias(c) for c in ("max_amount", "last_dt")],
    )
    mean = F.col("total_amount") / F.col("tx_count")

    def add(total: Column, part: Column) -> Column:
        away = part["total_amount"] / part["tx_count"] - mean
        return total + part["deviation"] + part["tx_count"] * away * away

    deviation = F.aggregate("parts", F.lit(0.0), add)
    return sums.withColumn("deviation", deviation).select(*_names(CARDS_SCHEMA))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _current(spark: SparkSession, store: str) -> DataFrame:
    merged, parts = _finished(spark, store, "upto"), _finished(spark, store, "part")
    last = max(merged, default=0)
    paths = [merged[last]] if last else []
    paths += [path for number, path in parts.items() if number > last]
    if not paths:
        return spark.createDataFrame([], CARDS_SCHEMA)
    stored = spark.read.schema(CARDS_SCHEMA).parquet(*paths)
    return stored if len(paths) == 1 else _combined(stored)


def add_transactions(spark: SparkSession, store: str, rows: DataFrame) -> int:
    """Add a file's transactions to the store; returns how many were new.

    Transactions that an earlier file held are copies and change nothing. A file without a
    required column is refused.
    """
    require_columns(rows, COLUMNS)
    parts = _finished(spark, store, "part")
    number = max(parts, default=0) + 1
    part = f"{number:08d}-{uuid.uuid4().hex}"
    earlier = [path.rsplit("/part-", 1)[-1] for path in parts.values()]
    # One task per folder of ids, which holds a bounded number of rows.
    new = _new_rows(spark, rows, store, earlier).repartition("id_block").sortWithinPartitions("id_block", "TransactionID")
    new.write.partitionBy("id_block").parquet(f"{store}/rows/part={part}")
    added = _read_rows(spark, store, [part])
    count = added.count()
    if count:
        _card_moments(added).write.parquet(f"{store}/cards/part-{part}")
        if number - max(_finished(spark, store, "upto"), default=0) >= PARTS:
            _current(spark, store).write.parquet(f"{store}/cards/upto-{number:08d}-{uuid.uuid4().hex}")
    return count


def read_card_statistics(spark: SparkSession, store: str) -> DataFrame:
    """One row per card over all files added so far."""
    n = F.col("tx_count")
    spread = F.when(n > 1, F.sqrt(F.col("deviation") / (n - 1))).otherwise(0.0)
    return _current(spark, store).select(
        F.col("card1").alias("customer_proxy"),
        "tx_count",
        "fraud_tx_count",
        "total_amount",
        (F.col("total_amount") / n).alias("avg_amount"),
        spread.alias("std_amount"),
        "max_amount",
        "last_dt",
    )
