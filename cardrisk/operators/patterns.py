"""Suspicious patterns per card proxy and per device.

card1 stands for the customer. Per-card aggregates use partial aggregation, so a
card holding a large share of all rows is pre-aggregated before its shuffle.
Joins of row-level data to per-card statistics take them as a stored table: adaptive
execution broadcasts it when its measured size allows and otherwise splits a hot card's
rows, which it can't do when the statistics are aggregated within the join. Sequence patterns use the blocked previous-row helper.
Inputs are once per TransactionID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import device_key, hour_bucket, round_half_up
from cardrisk.operators.segments import fraud_indicator
from cardrisk.operators.sequence import with_previous, with_run_start


def customer_metrics(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.col("card1").alias("customer_proxy")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("TransactionAmt").alias("total_amount"),
        F.avg("TransactionAmt").alias("avg_amount"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
    )


def with_device_key(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """Left join of identity onto transactions, plus the normalized device_key."""
    ident = identity.select("TransactionID", "DeviceType", "DeviceInfo")
    return tx.join(ident, "TransactionID", "left").withColumn(
        "device_key", device_key("DeviceType", "DeviceInfo")
    )


def enrich_identity(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """All transaction columns plus DeviceType and DeviceInfo (null without identity)."""
    ident = identity.select("TransactionID", "DeviceType", "DeviceInfo")
    return tx.join(ident, "TransactionID", "left")


def device_metrics(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """Volume, amounts, fraud and distinct cards per device key.

    The unknown device holds most rows; the distinct-card count is planned as a
    two-level aggregate on (device_key, card1), which spreads that key.
    """
    return with_device_key(tx, identity).groupBy("device_key").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("TransactionAmt").alias("total_amount"),
        F.avg("TransactionAmt").alias("avg_amount"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
        F.count_distinct("card1").alias("distinct_customer_proxies"),
    )


def hourly_velocity(tx: DataFrame, min_tx: int = 5) -> DataFrame:
    return (
        tx.groupBy(
            F.col("card1").alias("customer_proxy"),
            hour_bucket("TransactionDT").alias("hour_bucket"),
        )
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("TransactionAmt").alias("total_amount"))
        .filter(F.col("tx_count") >= min_tx)
    )


def card_amount_stats(tx: DataFrame) -> DataFrame:
    """count, fraud count, and mean, sample deviation (0 for one row) and max of the amount per card."""
    return tx.groupBy("card1").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg("TransactionAmt").alias("avg_amount"),
        F.coalesce(F.stddev_samp("TransactionAmt"), F.lit(0.0)).alias("std_amount"),
        F.max("TransactionAmt").alias("max_amount"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
    )


def customer_baseline(stats: DataFrame, k: float = 3.0) -> DataFrame:
    return stats.select(
        F.col("card1").alias("customer_proxy"),
        "tx_count",
        "avg_amount",
        "std_amount",
        (F.col("avg_amount") + F.lit(k) * F.col("std_amount")).alias("threshold_amount"),
        "max_amount",
    )


def can_exceed(n_col: str, k: float) -> F.Column:
    """True when a card with n rows can have a row above mean + k * sample deviation.

    The largest in-sample z-score of n values is (n - 1) / sqrt(n), so smaller cards
    are skipped before the join (with k = 3 that is every card below 11 rows).
    """
    n = F.col(n_col).cast("double")
    return (n - 1) / F.sqrt(n) > F.lit(k - 1e-9)


def amount_outliers(tx: DataFrame, stats: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose amount is strictly above the card's mean + k sample deviations.

    `stats` are the `card_amount_stats` of the same rows.
    """
    stats = stats.filter(can_exceed("tx_count", k) & (F.col("std_amount") > 0))
    rows = tx.select("TransactionID", "card1", "TransactionAmt")
    return (
        rows.join(stats.select("card1", "avg_amount", "std_amount"), "card1")
        .filter(F.col("TransactionAmt") > F.col("avg_amount") + F.lit(k) * F.col("std_amount"))
        .select(
            "TransactionID",
            F.col("card1").alias("customer_proxy"),
            "TransactionAmt",
            "avg_amount",
            "std_amount",
        )
    )


def top_outliers(tx: DataFrame, stats: DataFrame, n: int = 20, k: float = 3.0) -> DataFrame:
    out = amount_outliers(tx, stats, k)
    order = [F.col("TransactionAmt").desc(), F.col("TransactionID").asc()]
    top = out.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "TransactionID",
        "customer_proxy",
        round_half_up("TransactionAmt").alias("transaction_amount"),
        round_half_up("avg_amount").alias("avg_amount"),
        round_half_up("std_amount").alias("std_amount"),
        round_half_up(F.col("avg_amount") + F.lit(k) * F.col("std_amount")).alias(
            "threshold_amount"
        ),
    )


def many_devices(tx: DataFrame, identity: DataFrame, min_devices: int = 3) -> DataFrame:
    return (
        with_device_key(tx, identity)
        .groupBy(F.col("card1").alias("customer_proxy"))
        .agg(
            F.count_distinct("device_key").alias("distinct_devices"),
            F.count(F.lit(1)).alias("tx_count"),
        )
        .filter(F.col("distinct_devices") >= min_devices)
    )


def shared_devices(tx: DataFrame, identity: DataFrame, min_customers: int = 3) -> DataFrame:
    return (
        with_device_key(tx, identity)
        .groupBy("device_key")
        .agg(
            F.count_distinct("card1").alias("distinct_customer_proxies"),
            F.count(F.lit(1)).alias("tx_count"),
        )
        .filter(F.col("distinct_customer_proxies") >= min_customers)
    )


def _with_prev(tx: DataFrame, dedup: bool, partitions: int | None = None) -> DataFrame:
    cols = tx.select("TransactionID", "card1", "TransactionDT", "addr1")
    return with_previous(cols, ["card1"], ["TransactionDT", "addr1"], dedup=dedup, partitions=partitions)


def region_changes(
    tx: DataFrame, max_gap: int = 3600, dedup: bool = False, partitions: int | None = None
) -> DataFrame:
    """Consecutive rows of a card in different non-null regions at most max_gap apart."""
    p = _with_prev(tx, dedup, partitions)
    delta = F.col("TransactionDT") - F.col("prev_TransactionDT")
    return p.filter(
        F.col("has_prev")
        & F.col("addr1").isNotNull()
        & F.col("prev_addr1").isNotNull()
        & (F.col("addr1") != F.col("prev_addr1"))
        & (delta <= max_gap)
    ).select(
        F.col("card1").alias("customer_proxy"),
        "TransactionID",
        "TransactionDT",
        F.col("addr1").alias("region_proxy"),
        F.col("prev_addr1").alias("prev_region"),
        delta.alias("dt_delta_seconds"),
    )


def gap_columns(gap: F.Column, fast_seconds: int) -> dict[str, F.Column]:
    return {
        "fast_repeat_flag": F.when(gap < fast_seconds, 1).otherwise(0),
        "gap_log1p": F.coalesce(F.log1p(gap.cast("double")), F.lit(0.0)),
    }


def prev_txn_gap(
    tx: DataFrame, fast_seconds: int = 60, dedup: bool = False, partitions: int | None = None
) -> DataFrame:
    """Seconds since the card's previous row (clipped at 0), fast-repeat flag, log gap."""
    p = _with_prev(tx, dedup, partitions)
    gap = F.when(
        F.col("has_prev"), F.greatest(F.col("TransactionDT") - F.col("prev_TransactionDT"), F.lit(0))
    ).cast("long")
    return p.select(
        "TransactionID",
        F.col("card1").alias("customer_proxy"),
        "TransactionDT",
        gap.alias("gap_seconds"),
    ).withColumns(gap_columns(F.col("gap_seconds"), fast_seconds))


def card_session_bursts(tx: DataFrame, max_gap: int = 3600, fast_seconds: int = 60) -> DataFrame:
    """One row per card session: payments that each follow less than `max_gap` seconds after the last."""
    rows = tx.select("TransactionID", "card1", "TransactionDT", "TransactionAmt")
    runs = with_run_start(rows, ["card1"], max_gap)
    gap = F.col("TransactionDT") - F.col("prev_TransactionDT")
    inside = F.col("TransactionID") != F.col("run.id")
    return (
        runs.groupBy(F.col("card1").alias("customer_proxy"), "run")
        .agg(
            F.min("TransactionDT").alias("session_start"),
            F.max("TransactionDT").alias("session_end"),
            F.count("*").alias("tx_count"),
            F.sum("TransactionAmt").alias("total_amount"),
            F.count_if(inside & (gap < fast_seconds)).alias("fast_repeat_count"),
        )
        .select(
            "customer_proxy",
            "session_start",
            "session_end",
            (F.col("session_end") - F.col("session_start")).alias("duration_seconds"),
            "tx_count",
            "total_amount",
            "fast_repeat_count",
        )
    )


def suspicious_customer_summary(
    tx: DataFrame,
    identity: DataFrame,
    stats: DataFrame,
    burst_min_tx: int = 5,
    k: float = 3.0,
    min_devices: int = 3,
    max_gap: int = 3600,
    fast_seconds: int = 60,
) -> DataFrame:
    """Which of five patterns fire per card: bursts, outliers, devices, region hops, repeats.

    Each pattern is one per-card aggregate; they are joined on card1 (all sides
    are already one row per card, so the joins carry no skew).
    """
    base = (
        with_device_key(tx, identity)
        .groupBy("card1")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
            F.count_distinct("device_key").alias("distinct_devices"),
        )
    )
    bursts = (
        hourly_velocity(tx, burst_min_tx)
        .groupBy(F.col("customer_proxy").alias("card1"))
        .agg(F.count(F.lit(1)).alias("burst_hours"))
    )
    outliers = (
        amount_outliers(tx, stats, k)
        .groupBy(F.col("customer_proxy").alias("card1"))
        .agg(F.count(F.lit(1)).alias("outlier_count"))
    )
    p = _with_prev(tx, dedup=False)
    delta = F.col("TransactionDT") - F.col("prev_TransactionDT")
    change = (
        F.col("has_prev")
        & F.col("addr1").isNotNull()
        & F.col("prev_addr1").isNotNull()
        & (F.col("addr1") != F.col("prev_addr1"))
        & (delta <= max_gap)
    )
    fast = F.col("has_prev") & (F.greatest(delta, F.lit(0)) < fast_seconds)
    seq = p.groupBy("card1").agg(
        F.count_if(change).alias("region_change_count"),
        F.count_if(fast).alias("fast_repeat_count"),
    )
    out = (
        base.join(bursts, "card1", "left")
        .join(outliers, "card1", "left")
        .join(seq, "card1", "left")
        .fillna(0, ["burst_hours", "outlier_count", "region_change_count", "fast_repeat_count"])
    )
    many = F.col("distinct_devices") >= min_devices
    fired = [
        F.col("burst_hours") > 0,
        F.col("outlier_count") > 0,
        many,
        F.col("region_change_count") > 0,
        F.col("fast_repeat_count") > 0,
    ]
    count = sum(F.when(c, 1).otherwise(0) for c in fired)
    return out.select(
        F.col("card1").alias("customer_proxy"),
        "tx_count",
        "fraud_tx_count",
        F.col("burst_hours").cast("long").alias("burst_hours"),
        F.col("outlier_count").cast("long").alias("outlier_count"),
        "distinct_devices",
        many.alias("many_devices_flag"),
        F.col("region_change_count").cast("long").alias("region_change_count"),
        F.col("fast_repeat_count").cast("long").alias("fast_repeat_count"),
        count.cast("int").alias("pattern_count"),
    ).filter(F.col("pattern_count") > 0)

