"""Combinations of transaction attributes with more fraud than any part of them explains."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import amount_bucket, label_or_missing, pct_half_up
from cardrisk.operators.segments import fraud_indicator

MOST_CONDITIONS = 3


def attributes() -> dict[str, Column]:
    """The attributes that are combined, in the order in which conditions are listed."""
    texts = ["card4", "card6", "P_emaildomain", "R_emaildomain", "DeviceType"]
    return {
        "ProductCD": F.upper(F.trim("ProductCD")),
        **{name: label_or_missing(name) for name in texts},
        "amount_bucket": amount_bucket("TransactionAmt"),
    }


def _parts(conditions: str, size: int) -> Column:
    """All lists got by dropping one or more of `size` conditions."""
    kept = [c for n in range(size) for c in combinations(range(size), n)]
    return F.array(*[F.array(*[F.col(conditions)[i] for i in part]).cast("array<string>") for part in kept])


def risky_combinations(tx: DataFrame, identity: DataFrame, min_tx: int = 100) -> DataFrame:
    """Two or three conditions with a higher fraud rate than every selection by fewer of them.

    Transactions are first counted by all attributes together; these counts, not the rows,
    are then summed for every choice of attributes. A part of a combination has at least as
    many transactions, so all parts of those that are frequent enough are at hand.
    """
    named = [F.concat(F.lit(f"{n}="), c).alias(n) for n, c in attributes().items()]
    joined = tx.join(identity.select("TransactionID", "DeviceType"), "TransactionID", "left")
    cells = joined.select(*named, fraud_indicator().alias("fraud")).groupBy(*attributes()).agg(
        F.count("*").alias("tx_count"), F.sum("fraud").cast("long").alias("fraud_tx_count")
    )
    chosen = [c for n in range(MOST_CONDITIONS + 1) for c in combinations(attributes(), n)]
    lists = F.array(*[F.array(*c).cast("array<string>") for c in chosen])
    counts = cells.select(F.explode(lists).alias("conditions"), "tx_count", "fraud_tx_count")
    counts = counts.groupBy("conditions").agg(F.sum("tx_count").alias("tx_count"), F.sum("fraud_tx_count").alias("fraud_tx_count"))
    return _beyond_their_parts(counts.where(F.col("tx_count") >= min_tx))


def _beyond_their_parts(counts: DataFrame) -> DataFrame:
    size = F.size("conditions")
    parts = F.when(size == 2, _parts("conditions", 2)).when(size == 3, _parts("conditions", 3))
    wider = counts.select(
        F.col("conditions").alias("part"), F.col("tx_count").alias("part_tx"), F.col("fraud_tx_count").alias("part_fraud")
    )
    compared = counts.where(size >= 2).withColumn("part", F.explode(parts)).join(wider, "part")
    # Fractions are compared by cross products, without rounding.
    own, other = F.col("fraud_tx_count").cast("decimal(19,0)"), F.col("part_fraud").cast("decimal(19,0)")
    higher = own * F.col("part_tx") > other * F.col("tx_count")
    all_rate = F.max(F.when(F.size("part") == 0, F.col("part_fraud") / F.col("part_tx")))
    found = compared.groupBy("conditions", "tx_count", "fraud_tx_count").agg(
        F.every(higher).alias("beyond"), all_rate.alias("all_rate")
    )
    return found.where("beyond").select(
        "conditions", "tx_count", "fraud_tx_count",
        pct_half_up("fraud_tx_count", "tx_count").alias("fraud_rate_pct"),
        (F.col("fraud_tx_count") / F.col("tx_count") / F.col("all_rate")).alias("lift"),
    )
