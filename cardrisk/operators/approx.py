"""Bounded-memory approximate statistics for very large tables.

Quantiles use Spark's Greenwald-Khanna sketch (`percentile_approx`, accuracy =
1 / relative rank error), distinct counts HyperLogLog++ (`approx_count_distinct`).
Both merge per-partition sketches of fixed size, so memory does not grow with rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import norm_text
from cardrisk.operators.patterns import with_device_key

# The largest sketch of Spark's distinct counts reaches this error.
LEAST_RELATIVE_ERROR = 0.006
DEFAULT_QUANTILES = [0.5, 0.75, 0.9, 0.95, 0.99]


def _rsd(relative_error: float) -> float:
    """HLL++ relative standard deviation giving `relative_error` for about 95% of counts."""
    if relative_error < LEAST_RELATIVE_ERROR:
        raise ValueError(f"relative_error must be at least {LEAST_RELATIVE_ERROR}, not {relative_error}")
    return relative_error / 2.5


def approx_amount_quantiles(
    tx: DataFrame, quantiles: list[float] | None = None, relative_error: float = 0.001
) -> DataFrame:
    qs = list(quantiles or DEFAULT_QUANTILES)
    accuracy = int(math.ceil(1.0 / relative_error))
    values = tx.agg(F.percentile_approx("TransactionAmt", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value")
    )


def approx_shared_devices(
    tx: DataFrame, identity: DataFrame, min_customers: int = 3, relative_error: float = 0.05
) -> DataFrame:
    return (
        with_device_key(tx, identity)
        .groupBy("device_key")
        .agg(
            F.approx_count_distinct("card1", _rsd(relative_error)).alias("approx_customers"),
            F.count(F.lit(1)).alias("tx_count"),
        )
        .filter(F.col("approx_customers") >= min_customers)
    )


def approx_customer_count(tx: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct cards per product segment plus an 'ALL' row, in one pass."""
    seg = tx.withColumn("segment", norm_text("ProductCD", upper=True))
    out = seg.rollup("segment").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.approx_count_distinct("card1", _rsd(relative_error)).alias("approx_customers"),
        F.grouping("segment").alias("__total"),
    )
    return out.select(
        F.when(F.col("__total") == 1, F.lit("ALL")).otherwise(F.col("segment")).alias("segment"),
        "tx_count",
        "approx_customers",
    )
