"""Jobs that search the stored transactions for rings, combinations, frequent values and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import combinations, frequent, rings, summaries
from cardrisk.session import work_path
from cardrisk.sources.sinks import input_signature, write_table_once
from cardrisk.sources.tables import identity, table_path, transactions


def _base(spark: SparkSession, data_dir: str, job: str, *params: object) -> str:
    sources = [table_path(data_dir, name) for name in ("transactions", "identity")]
    return work_path(spark, job, input_signature(spark, sources), *params)


def find_fraud_rings(spark: SparkSession, data_dir: str, max_cards: int = 10) -> DataFrame:
    """Groups of cards that share devices, with size, money and fraud; the members are stored as a table."""
    base = _base(spark, data_dir, "fraud_rings", max_cards)

    def store(df: DataFrame, name: str) -> DataFrame:
        return write_table_once(spark, df, f"{base}/{name}")

    tx = transactions(spark, data_dir, ["card1", "isFraud", "TransactionAmt"])
    devices = store(rings.linking_devices(tx, identity(spark, data_dir, ["DeviceType", "DeviceInfo"]), max_cards), "devices")
    return rings.fraud_rings(tx, devices, store(rings.ring_members(devices, store), "members"))


def find_risky_combinations(spark: SparkSession, data_dir: str, min_tx: int = 100) -> DataFrame:
    """Two or three attribute values that together have more fraud than any part of them."""
    columns = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "TransactionAmt", "isFraud"]
    return combinations.risky_combinations(
        transactions(spark, data_dir, columns), identity(spark, data_dir, ["DeviceType"]), min_tx
    )


def frequent_values(spark: SparkSession, data_dir: str, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """The most common cards, regions, email domains and devices, within a stated error."""
    texts = {c: F.lower(F.trim(c)) for c in ("P_emaildomain", "R_emaildomain")}
    numbers = {c: F.col(c).cast("string") for c in ("card1", "addr1")}
    tx = transactions(spark, data_dir, [*numbers, *texts])
    devices = identity(spark, data_dir, ["DeviceInfo"])
    found = frequent.frequent_values(tx, numbers | texts, share, error)
    return found.unionByName(
        frequent.frequent_values(devices, {"DeviceInfo": F.lower(F.trim("DeviceInfo"))}, share, error)
    )


def day_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily summaries of these transactions."""
    rows = summaries.daily_summaries(
        transactions(spark, data_dir, ["TransactionDT", "card1", "TransactionAmt"]),
        identity(spark, data_dir, ["DeviceType", "DeviceInfo"]),
    )
    return write_table_once(spark, rows, _base(spark, data_dir, "day_summaries"))


def trailing_activity(spark: SparkSession, data_dir: str, window_days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Active cards and devices and typical amounts of the days up to each day."""
    return summaries.trailing_activity(day_summaries(spark, data_dir), list(window_days)).select(
        "window_days", "day", "tx_count", "approx_cards", "approx_devices", "median_amount", "p95_amount"
    )
