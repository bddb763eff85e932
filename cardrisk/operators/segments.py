"""Fraud rates by segment: products, card networks, email domains, amount bands, regions.

All segment tables are one grouped aggregate over the transactions (partial
aggregation map-side, so a huge segment costs no more than a small one), followed
by filters and, where the report is a top-k, a `TakeOrderedAndProject`.
Input transactions must be once per TransactionID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions import amount_bucket, label_or_missing, norm_text, pct_half_up

def fraud_indicator() -> Column:
    """1 for a fraud row, else 0."""
    return F.when(F.col("isFraud") == 1, 1).otherwise(0)


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
    ]


def segment_rates(
    tx: DataFrame, key: Column | list[Column], min_tx: int | None = None
) -> DataFrame:
    """tx_count, fraud_tx_count and fraud_rate_pct (2 decimals, half up) per key.

    `key` is one or more aliased columns; a null key is its own group.
    """
    keys = key if isinstance(key, list) else [key]
    out = tx.groupBy(*keys).agg(*_counts())
    if min_tx is not None:
        out = out.filter(F.col("tx_count") >= min_tx)
    return out.withColumn("fraud_rate_pct", pct_half_up("fraud_tx_count", "tx_count"))


def fraud_by_product(tx: DataFrame) -> DataFrame:
    return segment_rates(tx, norm_text("ProductCD", upper=True).alias("ProductCD"))


def fraud_by_card4(tx: DataFrame) -> DataFrame:
    return segment_rates(tx, norm_text("card4").alias("card4"))


def fraud_by_card6(tx: DataFrame) -> DataFrame:
    return segment_rates(tx, norm_text("card6").alias("card6"))


def fraud_by_p_email(tx: DataFrame, min_tx: int = 100) -> DataFrame:
    return segment_rates(tx, norm_text("P_emaildomain").alias("P_emaildomain"), min_tx)


def fraud_by_r_email(tx: DataFrame, min_tx: int = 100) -> DataFrame:
    return segment_rates(tx, norm_text("R_emaildomain").alias("R_emaildomain"), min_tx)


def fraud_by_amount_bucket(tx: DataFrame) -> DataFrame:
    return segment_rates(tx, amount_bucket("TransactionAmt").alias("amount_bucket"))


def region_product_metrics(tx: DataFrame, min_tx: int | None = None) -> DataFrame:
    """Volume and fraud rate per (addr1, normalized ProductCD) pair."""
    keys = [
        F.col("addr1").alias("region_proxy"),
        norm_text("ProductCD", upper=True).alias("product_segment"),
    ]
    return segment_rates(tx, keys, min_tx)


def region_product_suspicious(tx: DataFrame, min_tx: int = 20) -> DataFrame:
    return region_product_metrics(tx, min_tx)


def overall_fraud_rate(tx: DataFrame) -> DataFrame:
    return tx.agg(*_counts()).select(
        F.col("tx_count").alias("total_transactions"),
        F.col("fraud_tx_count").alias("fraud_transactions"),
        pct_half_up("fraud_tx_count", "tx_count", 2).alias("fraud_rate_pct"),
        pct_half_up("fraud_tx_count", "tx_count", 4).alias("fraud_rate_pct_4"),
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top n rows by `order` (a TakeOrderedAndProject) with rank 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def r_email_top(tx: DataFrame, min_tx: int = 100, n: int = 12) -> DataFrame:
    """Riskiest recipient domains with at least min_tx rows; missing shown as 'missing'."""
    seg = segment_rates(tx, label_or_missing("R_emaildomain").alias("domain"), min_tx)
    order = [
        F.col("fraud_rate_pct").desc(),
        F.col("tx_count").desc(),
        F.col("domain").asc_nulls_last(),
    ]
    return _ranked_top(seg, order, n).select("rank", "domain", "tx_count", "fraud_rate_pct")


def top_suspicious_patterns(tx: DataFrame, n: int = 20, min_tx: int = 100) -> DataFrame:
    """Top segments across product and both email domains, from a single scan.

    Each row is expanded into its three (pattern_type, pattern_value) pairs before one
    grouped aggregate; products need no volume, domains need min_tx rows.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("ProductCD").alias("t"), norm_text("ProductCD", upper=True).alias("v")),
            F.struct(F.lit("R_emaildomain").alias("t"), label_or_missing("R_emaildomain").alias("v")),
            F.struct(F.lit("P_emaildomain").alias("t"), label_or_missing("P_emaildomain").alias("v")),
        )
    )
    seg = segment_rates(
        tx.select(pairs.alias("p"), "isFraud"),
        [F.col("p.t").alias("pattern_type"), F.col("p.v").alias("pattern_value")],
    ).filter((F.col("pattern_type") == "ProductCD") | (F.col("tx_count") >= min_tx))
    order = [
        F.col("fraud_rate_pct").desc(),
        F.col("tx_count").desc(),
        F.col("pattern_type").asc(),
        F.col("pattern_value").asc_nulls_last(),
    ]
    return _ranked_top(seg, order, n).select(
        "rank", "pattern_type", "pattern_value", "tx_count", "fraud_rate_pct"
    )


def segment_key(column: str) -> Column:
    """Normalized segment value of a segment column, as the evidence screens show it."""
    if column == "ProductCD":
        return norm_text("ProductCD", upper=True)
    return label_or_missing(column)


def normalize_segment_value(column: str, value: str | None) -> str | None:
    """The same normalization as `segment_key`, for a parameter given in Python."""
    v = (value or "").strip(" ")
    if column == "ProductCD":
        return v.upper() or None
    return v.lower() or "missing"


def pinned_segment(
    spark: SparkSession, tx: DataFrame, column: str, value: str | None, n: int = 10
) -> DataFrame:
    """Segment table of `column` with the chosen segment first, then by rate.

    The chosen segment is a zero row when absent. The portfolio rate is the rate over
    all rows, carried on every output row.
    """
    chosen = normalize_segment_value(column, value)
    seg = segment_rates(tx, segment_key(column).alias("segment_value"))
    everything = Window.partitionBy()
    seg = seg.withColumns(
        {
            "all_tx": F.sum("tx_count").over(everything),
            "all_fraud": F.sum("fraud_tx_count").over(everything),
        }
    )
    is_chosen = F.col("segment_value").eqNullSafe(F.lit(chosen))
    # The chosen segment's row, or a zero row when it is absent: one aggregate over the
    # (at most one) matching segment row and a zero row.
    zero = spark.range(1).select(
        F.lit(chosen).cast("string").alias("segment_value"),
        F.lit(0).cast("long").alias("tx_count"),
        F.lit(0).cast("long").alias("fraud_tx_count"),
        F.lit(0.0).alias("fraud_rate_pct"),
        F.lit(None).cast("long").alias("all_tx"),
        F.lit(None).cast("long").alias("all_fraud"),
    )
    chosen_row = (
        seg.filter(is_chosen)
        .select(*zero.columns)
        .unionByName(zero)
        .agg(
            F.first("segment_value").alias("segment_value"),
            F.max("tx_count").alias("tx_count"),
            F.max("fraud_tx_count").alias("fraud_tx_count"),
            F.max("fraud_rate_pct").alias("fraud_rate_pct"),
            F.max("all_tx").alias("all_tx"),
            F.max("all_fraud").alias("all_fraud"),
        )
        .withColumn("pin", F.lit(0))
    )
    order = [
        F.col("fraud_rate_pct").desc(),
        F.col("tx_count").desc(),
        F.col("segment_value").asc_nulls_last(),
    ]
    others = (
        seg.filter(~is_chosen)
        .orderBy(*order)
        .limit(max(n - 1, 0))
        .select(
            "segment_value", "tx_count", "fraud_tx_count", "fraud_rate_pct",
            "all_tx", "all_fraud", F.lit(1).alias("pin"),
        )
    )
    rows = chosen_row.unionByName(others)
    return rows.select(
        F.row_number().over(Window.orderBy(F.col("pin"), *order)).alias("position"),
        "segment_value",
        "tx_count",
        "fraud_tx_count",
        "fraud_rate_pct",
        pct_half_up(F.max("all_fraud").over(everything), F.max("all_tx").over(everything)).alias(
            "portfolio_rate_pct"
        ),
    ).filter(F.col("position") <= n)


# Dimensions of the segment risk report, in report order.
REPORT_DIMENSIONS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "amount_bucket"]


def segment_risk_report(tx: DataFrame, min_tx: int = 100) -> DataFrame:
    """Every dimension's segment rates in one table, with lift over the portfolio rate.

    One scan: each row becomes six (dimension, value) pairs, one grouped aggregate.
    Portfolio totals are per dimension sums over the small grouped table (every
    dimension covers all rows), taken before the volume filter.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("ProductCD").alias("d"), norm_text("ProductCD", upper=True).alias("v")),
            F.struct(F.lit("card4").alias("d"), label_or_missing("card4").alias("v")),
            F.struct(F.lit("card6").alias("d"), label_or_missing("card6").alias("v")),
            F.struct(F.lit("P_emaildomain").alias("d"), label_or_missing("P_emaildomain").alias("v")),
            F.struct(F.lit("R_emaildomain").alias("d"), label_or_missing("R_emaildomain").alias("v")),
            F.struct(F.lit("amount_bucket").alias("d"), amount_bucket("TransactionAmt").alias("v")),
        )
    )
    seg = segment_rates(
        tx.select(pairs.alias("p"), "isFraud"),
        [F.col("p.d").alias("dimension"), F.col("p.v").alias("value")],
    )
    per_dim = Window.partitionBy("dimension")
    seg = seg.withColumns(
        {
            "all_tx": F.sum("tx_count").over(per_dim),
            "all_fraud": F.sum("fraud_tx_count").over(per_dim),
        }
    ).filter(F.col("tx_count") >= min_tx)
    lift = F.when(
        F.col("all_fraud") > 0,
        (F.col("fraud_tx_count") / F.col("tx_count")) / (F.col("all_fraud") / F.col("all_tx")),
    )
    return seg.select(
        "dimension", "value", "tx_count", "fraud_tx_count", "fraud_rate_pct", lift.alias("lift")
    )
