"""Daily summaries from which any range of days can be answered.

A day is kept as one row: its number of transactions, HyperLogLog sketches of its cards and
devices, and a KLL sketch of its amounts. Sketches of several days merge into one as good as a
sketch of all their rows, so a range reads a few kilobytes a day and never the transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import hour_bucket
from cardrisk.operators.patterns import with_device_key

DAY_SECONDS = 86_400
UNKNOWN_DEVICE = "unknown_type|unknown_device"
# 2^13 registers: distinct counts have a standard error of 1.15 %.
DISTINCT_BITS = 13
# Amounts' ranks are off by about 0.3 % of the rows.
RANK_SIZE = 1_000
QUANTILES = {"median_amount": 0.5, "p95_amount": 0.95}


def daily_summaries(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """One row of counts and sketches per day that has transactions."""
    device = F.when(F.col("device_key") != UNKNOWN_DEVICE, F.col("device_key"))
    return with_device_key(tx, identity).groupBy(hour_bucket("TransactionDT", DAY_SECONDS).alias("day")).agg(
        F.count("*").alias("tx_count"),
        F.hll_sketch_agg("card1", DISTINCT_BITS).alias("cards"),
        F.hll_sketch_agg(device, DISTINCT_BITS).alias("devices"),
        F.kll_sketch_agg_double("TransactionAmt", RANK_SIZE).alias("amounts"),
    )


def range_activity(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every range of days (first_day, last_day and its other columns) with its activity.

    Ranges without transactions count 0 and have no typical amounts.
    """
    wanted = ranges.withColumn("range", F.struct(*ranges.columns))
    days = wanted.select("range", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day", "left").groupBy("range").agg(
        F.coalesce(F.sum("tx_count"), F.lit(0)).alias("tx_count"),
        F.hll_union_agg("cards").alias("cards"),
        F.hll_union_agg("devices").alias("devices"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    found = F.col("tx_count") > 0
    typical = {n: F.when(found, F.kll_sketch_get_quantile_double("amounts", F.lit(q))) for n, q in QUANTILES.items()}
    return merged.select(
        "range.*",
        "tx_count",
        *[F.when(found, F.hll_sketch_estimate(c)).otherwise(0).alias(f"approx_{c}") for c in ("cards", "devices")],
        *[c.alias(n) for n, c in typical.items()],
    )


def trailing_activity(summaries: DataFrame, window_days: list[int]) -> DataFrame:
    """For every day from the first to the last: the activity of the days up to it, per window length."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    lengths = F.explode(F.array(*[F.lit(int(n)) for n in window_days])).alias("window_days")
    ends = span.select(lengths, "first", "last").select(
        "window_days", F.explode(F.sequence("first", "last")).alias("last_day")
    )
    ranges = ends.withColumn("first_day", F.col("last_day") - F.col("window_days") + 1)
    return range_activity(summaries, ranges).withColumnRenamed("last_day", "day").drop("first_day")
