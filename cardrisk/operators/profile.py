"""Dataset profiling: shape, column profile, descriptive statistics, distributions.

Whole-table statistics are single global aggregates (partial per partition, one
tiny final merge). Exact percentiles are ranked in bands of values, so that no task
holds all of them. Two-pass reports (histogram,
box plot, time bins) fetch a handful of scalars from the first pass and use them
as literals in the second.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions import norm_text, pct_half_up, round_half_up
from cardrisk.operators.percentiles import exact_percentiles
from cardrisk.operators.segments import fraud_indicator, segment_rates

def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Column count, stored row count and distinct TransactionID per table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("TransactionID").alias("distinct_ids"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            "row_count",
            "distinct_ids",
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: Spark type, nulls, null share and distinct values (null counts as one).

    Each column is read and counted by value on its own: stored columns lie apart, so the
    table is read once in all, and only values that differ within a task are shuffled. An
    empty table has no null share.
    """
    parts = []
    for c in raw.columns:
        values = raw.groupBy(F.col(f"`{c}`").alias("value")).agg(F.count("*").alias("n"))
        counts = values.agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing_count"),
            F.count("*").alias("distinct_count"),
        )
        parts.append(
            counts.select(
                F.lit(c).alias("column_name"),
                F.lit(raw.schema[c].dataType.simpleString()).alias("data_type"),
                "missing_count",
                (F.col("missing_count") * 100.0 / F.col("rows")).alias("missing_pct"),
                "distinct_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def missing_ranking(raw: DataFrame, n: int = 20) -> DataFrame:
    """Columns ranked by null share, highest first, ties by name."""
    nulls = [F.struct(F.lit(c).alias("name"), F.count_if(F.col(f"`{c}`").isNull()).alias("n")) for c in raw.columns]
    prof = raw.agg(F.count("*").alias("rows"), F.array(*nulls).alias("nulls")).select(
        "rows", F.explode("nulls").alias("c")
    ).select(F.col("c.name").alias("column_name"), (F.col("c.n") * 100.0 / F.col("rows")).alias("missing_pct"))
    order = [F.col("missing_pct").desc(), F.col("column_name").asc()]
    top = prof.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "column_name", "missing_pct"
    )


# What identifies a row of each stored table.
TABLE_KEYS = {
    "transactions": ["TransactionID"],
    "identity": ["TransactionID"],
    "score_requests": ["request_id"],
    "model_scores": ["TransactionID", "model_name"],
}


def source_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys, copies and ids without a transaction, per table.

    `tables` are named as in `TABLE_KEYS`. Tables without transaction ids have a null
    `unmatched_count`; an empty table gives zeros.
    """
    ids = tables["transactions"].select("TransactionID", F.lit(True).alias("known")).distinct()
    parts = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        keys = df.groupBy(*key).agg(F.count("*").alias("n"))
        unmatched = F.lit(None if name == "score_requests" else 0)
        if name in ("identity", "model_scores"):
            keys = keys.join(ids, "TransactionID", "left")
            unmatched = F.count_distinct(F.when(F.col("known").isNull(), F.col("TransactionID")))
        parts.append(
            keys.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.count("*").alias("key_count"),
                unmatched.cast("long").alias("unmatched_count"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "key_count",
                (F.col("row_count") - F.col("key_count")).alias("copy_count"),
                "unmatched_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def identity_coverage(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """Share of distinct transactions that have an identity row (inputs once per id)."""
    ids = identity.select("TransactionID", F.lit(1).alias("has_identity"))
    joined = tx.select("TransactionID").join(ids, "TransactionID", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("has_identity").alias("with_identity"),
    ).select(
        "transactions",
        "with_identity",
        pct_half_up("with_identity", "transactions").alias("coverage_pct"),
    )


def target_distribution(tx: DataFrame) -> DataFrame:
    counts = tx.groupBy("isFraud").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("isFraud", "row_count", pct_half_up("row_count", total, 4).alias("pct"))


def class_imbalance(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_transactions"),
        F.count_if(F.col("isFraud") == 0).cast("long").alias("non_fraud_transactions"),
    ).withColumn(
        "fraud_rate_pct", pct_half_up("fraud_transactions", "total_transactions", 4)
    )


def eda_summary(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(fraud_indicator()).cast("long").alias("fraud"),
        F.avg("TransactionAmt").alias("avg"),
        F.count_distinct("card1").alias("customer_proxies"),
    ).select(
        "total_transactions",
        pct_half_up("fraud", "total_transactions", 4).alias("fraud_share_pct"),
        round_half_up("avg").alias("avg_amount"),
        "customer_proxies",
    )


def dataset_overview(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("card1").alias("customer_proxies"),
        round_half_up(F.avg("TransactionAmt")).alias("avg_amount"),
        round_half_up(F.max("TransactionAmt")).alias("max_amount"),
    )


def bi_fraud_overview(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_transactions"),
        F.avg("TransactionAmt").alias("avg"),
        F.count_distinct("card1").alias("customer_proxy_count"),
    ).select(
        "total_transactions",
        "fraud_transactions",
        pct_half_up("fraud_transactions", "total_transactions", 4).alias("fraud_rate_pct"),
        round_half_up("avg").alias("avg_transaction_amount"),
        "customer_proxy_count",
    )


def amount_metrics(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.min("TransactionAmt").alias("min_amount"),
        F.avg("TransactionAmt").alias("avg_amount"),
        F.max("TransactionAmt").alias("max_amount"),
    )


def _moments(col: str) -> list[Column]:
    c = F.col(col).cast("double")
    return [
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    ]


def _describe(tx: DataFrame, col: str, quantiles: dict[str, float]) -> DataFrame:
    found = exact_percentiles(tx, col, quantiles).first()
    values = [F.lit(found[name]).cast("double").alias(name) for name in quantiles]
    return tx.agg(*_moments(col)).select("count", "mean", "std", "min", *values, "max")


def amount_describe(tx: DataFrame) -> DataFrame:
    qs = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    return _describe(tx, "TransactionAmt", qs)


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def amount_describe_by_class(tx: DataFrame) -> DataFrame:
    quartiles = exact_percentiles(tx, "TransactionAmt", QUARTILES, ["isFraud"])
    quartiles = quartiles.withColumnRenamed("isFraud", "of_class")
    stats = tx.groupBy("isFraud").agg(*_moments("TransactionAmt")).join(
        quartiles, F.col("isFraud").eqNullSafe(F.col("of_class")), "left"
    )
    rounded = ["mean", "std", "min", *QUARTILES, "max"]
    return stats.select(
        "isFraud", "count", *[round_half_up(c).alias(c) for c in rounded]
    )


def dt_describe(tx: DataFrame) -> DataFrame:
    return _describe(tx, "TransactionDT", QUARTILES)


def amount_histogram(spark: SparkSession, tx: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of TransactionAmt with empty bins included."""
    lo, hi = tx.agg(F.min("TransactionAmt"), F.max("TransactionAmt")).first()
    if lo is None:
        return spark.createDataFrame(
            [], "bin_index int, bin_start double, bin_end double, row_count bigint"
        )
    if hi == lo:
        return tx.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(0).alias("bin_index"),
            F.lit(float(lo)).alias("bin_start"),
            F.lit(float(hi)).alias("bin_end"),
            "row_count",
        )
    width = (hi - lo) / bins
    idx = F.least(
        F.floor((F.col("TransactionAmt") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)
    ).cast("int")
    counts = tx.groupBy(idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin_index"))
    return grid.join(counts, "bin_index", "left").select(
        "bin_index",
        (F.lit(lo) + F.col("bin_index") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + (F.col("bin_index") + 1) * F.lit(width)).alias("bin_end"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def amount_boxplot_stats(tx: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the count of points beyond them."""
    amt = F.col("TransactionAmt")
    q1, med, q3 = exact_percentiles(tx, "TransactionAmt", QUARTILES).first()
    if q1 is None:
        return tx.agg(
            *[F.lit(None).cast("double").alias(c) for c in
              ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker"]],
            F.lit(0).cast("long").alias("outlier_count"),
        )
    iqr = q3 - q1
    low, high = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return tx.agg(
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.min(F.when(amt >= low, amt)).alias("lower_whisker"),
        F.max(F.when(amt <= high, amt)).alias("upper_whisker"),
        F.count_if((amt < low) | (amt > high)).cast("long").alias("outlier_count"),
    )


CATEGORICAL_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]


def categorical_summary(
    tx: DataFrame, columns: list[str] | None = None, top_n: int = 15
) -> DataFrame:
    """Most frequent normalized values of each categorical column with fraud rates.

    One scan: rows are expanded into (column_name, value) pairs and grouped once;
    the per-column top-n ranks only the grouped table.
    """
    columns = columns or CATEGORICAL_COLUMNS
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("c"), norm_text(c, upper=(c == "ProductCD")).alias("v"))
                for c in columns
            ]
        )
    )
    seg = segment_rates(
        tx.select(pairs.alias("p"), "isFraud"),
        [F.col("p.c").alias("column_name"), F.col("p.v").alias("value")],
    )
    w = Window.partitionBy("column_name").orderBy(
        F.col("tx_count").desc(), F.col("value").asc_nulls_last()
    )
    return (
        seg.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top_n)
        .select("column_name", "rank", "value", "tx_count", "fraud_rate_pct")
    )


def time_decile_summary(tx: DataFrame, q: int = 10) -> DataFrame:
    """Fraud rate over equal-frequency bins of TransactionDT.

    Edges are exact continuous quantiles; repeated edges are dropped; bin i holds
    (e_i, e_{i+1}] and the first bin also e_0, so ties at an edge go to the lower bin.
    """
    dt = F.col("TransactionDT").cast("double")
    found = exact_percentiles(tx, "TransactionDT", {f"e{k}": k / q for k in range(q + 1)}).first()
    edges = sorted({e for e in found if e is not None})
    if not edges:
        return tx.limit(0).select(
            F.lit(0).alias("bin_index"), F.lit(0.0).alias("bin_low"), F.lit(0.0).alias("bin_high"),
            F.lit(0).cast("long").alias("tx_count"), F.lit(0.0).alias("fraud_rate_pct"),
        )
    if len(edges) == 1:
        edges = edges * 2
    inner = edges[1:-1]
    idx = F.lit(0)
    for e in inner:
        idx = idx + F.when(dt > F.lit(e), 1).otherwise(0)
    lows = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    highs = F.array(*[F.lit(float(e)) for e in edges[1:]])
    seg = segment_rates(tx, idx.cast("int").alias("bin_index"))
    bins = tx.sparkSession.range(len(edges) - 1).select(F.col("id").cast("int").alias("bin_index"))
    seg = bins.join(seg, "bin_index", "left").fillna(0, ["tx_count"])
    return seg.select(
        "bin_index",
        F.element_at(lows, F.col("bin_index") + 1).alias("bin_low"),
        F.element_at(highs, F.col("bin_index") + 1).alias("bin_high"),
        "tx_count",
        "fraud_rate_pct",
    )
