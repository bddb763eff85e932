"""Operational monitoring of the scoring inputs and outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import amount_bucket, label_or_missing, pct_half_up
from cardrisk.operators.percentiles import exact_percentiles

SECONDS_A_WEEK = 604800


def request_rejection_by_client(validated: DataFrame, raw: DataFrame) -> DataFrame:
    """Per sending channel: requests, rejected requests, rejection rate and the top reason.

    `validated` is the validation result, `raw` the stored requests (for the channel).
    The top reason is the most frequent among the channel's rejections, ties by name.
    """
    rows = validated.select("request_id", "is_valid", "reasons").join(
        raw.select("request_id", "client"), "request_id"
    )
    counts = rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )
    reasons = (
        rows.filter(~F.col("is_valid"))
        .select("client", F.explode("reasons").alias("reason"))
        .groupBy("client", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = reasons.withColumn(
        "r", F.row_number().over(Window.partitionBy("client").orderBy(F.col("n").desc(), "reason"))
    ).filter("r = 1")
    return counts.join(top.select("client", F.col("reason").alias("top_reason")), "client", "left").select(
        "client",
        "requests",
        "rejected",
        pct_half_up("rejected", "requests").alias("rejection_rate_pct"),
        "top_reason",
    )


def score_drift_by_day(model_scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per model and UTC day of scoring: scored rows, mean and median score, review rate."""
    ms = model_scores.filter(F.col("fraud_score").isNotNull()).dropDuplicates(
        ["TransactionID", "model_name"]
    )
    ms = ms.withColumn("score_date", F.to_date("scored_at"))
    day = ["model_name", "score_date"]
    medians = exact_percentiles(ms, "fraud_score", {"median_score": 0.5}, day)
    daily = ms.groupBy(*day).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg("fraud_score").alias("mean_score"),
        pct_half_up(F.count_if(F.col("fraud_score") >= threshold), F.count(F.lit(1))).alias(
            "review_rate_pct"
        ),
    )
    return daily.join(medians, day).select(*day, "scored_rows", "mean_score", "median_score", "review_rate_pct")


def model_calibration(scores: DataFrame, tx: DataFrame, bins: int = 10) -> DataFrame:
    """Per model, mean score and fraud rate in equal-width score bins, empty bins included.

    A well calibrated model has a fraud rate near its mean score in every bin. Scores that
    are missing, outside [0, 1] or without a transaction are left out.
    """
    once = scores.select("TransactionID", "model_name", "fraud_score").distinct()
    labelled = once.where("fraud_score BETWEEN 0 AND 1").join(tx, "TransactionID")
    # Compared with the edges themselves: 0.3 * 10 falls short of 3 in binary arithmetic.
    edges = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    index = F.size(F.filter(edges, lambda e: F.col("fraud_score") >= e))
    counted = labelled.groupBy("model_name", index.alias("bin_index")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
        F.avg("fraud_score").alias("mean_score"),
    )
    every = counted.select("model_name").distinct()
    every = every.select("model_name", F.explode(F.array(*[F.lit(i) for i in range(bins)])).alias("bin_index"))
    filled = every.join(counted, ["model_name", "bin_index"], "left").fillna(0, ["row_count", "fraud_count"])
    return filled.select(
        "model_name",
        "bin_index",
        (F.col("bin_index") / bins).alias("bin_low"),
        ((F.col("bin_index") + 1) / bins).alias("bin_high"),
        "row_count",
        "fraud_count",
        "mean_score",
        F.when(F.col("row_count") > 0, F.col("fraud_count") / F.col("row_count")).alias("fraud_rate"),
    )


def segment_rates_by_week(tx: DataFrame, min_tx: int = 100) -> DataFrame:
    """Weekly fraud rate of every product and e-mail domain beside its rate over all weeks.

    Domains with fewer than `min_tx` transactions altogether are left out.
    """
    values = {
        "ProductCD": F.upper(F.trim("ProductCD")),
        "P_emaildomain": label_or_missing("P_emaildomain"),
        "R_emaildomain": label_or_missing("R_emaildomain"),
    }
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in values.items()])
    week = F.expr(f"floor(TransactionDT / {SECONDS_A_WEEK})").alias("week")
    rows = tx.select(F.explode(pairs).alias("p"), week, "isFraud").select("p.*", "week", "isFraud")
    weekly = rows.groupBy("dimension", "value", "week").agg(
        F.count("*").alias("tx_count"), F.count_if(F.col("isFraud") == 1).alias("fraud_tx_count")
    )
    # One row per week and value is left, so a window over a value's weeks stays small.
    weeks = Window.partitionBy("dimension", "value")
    totals = weekly.withColumns(
        {"all_tx": F.sum("tx_count").over(weeks), "all_fraud": F.sum("fraud_tx_count").over(weeks)}
    )
    return totals.where((F.col("dimension") == "ProductCD") | (F.col("all_tx") >= min_tx)).select(
        "dimension",
        "value",
        "week",
        "tx_count",
        "fraud_tx_count",
        pct_half_up("fraud_tx_count", "tx_count").alias("fraud_rate_pct"),
        pct_half_up("all_fraud", "all_tx").alias("all_weeks_rate_pct"),
    )


def _value_counts(rows: DataFrame, fields: dict[str, Column], name: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in fields.items()])
    return rows.select(F.explode(pairs).alias("p")).groupBy("p.field", "p.value").agg(F.count("*").alias(name))


def request_drift(requests: DataFrame, tx: DataFrame, cards: DataFrame) -> DataFrame:
    """How far the mix of valid requests lies from that of the labelled transactions.

    One row per field and value with its count and share on both sides. `field_distance`
    is the share of one side that would have to change its value to match the other: 0
    for equal mixes, 1 for mixes without a common value. `cards` has one row for every
    card1 in `tx`. Missing text counts as the value 'missing'; a side without rows has
    shares of 0.
    """
    seen = requests.dropDuplicates(["request_id"]).join(
        cards.select("card1", F.lit("known").alias("card_seen")), "card1", "left"
    )
    text = {"card4": "card4", "card6": "card6", "p_emaildomain": "P_emaildomain", "r_emaildomain": "R_emaildomain"}
    of_requests = {
        "product_cd": label_or_missing("product_cd", upper=True),
        **{f: label_or_missing(f) for f in text},
        "amount_bucket": amount_bucket("transaction_amount"),
        "card_seen": F.coalesce("card_seen", F.lit("new")),
    }
    of_tx = {
        "product_cd": label_or_missing("ProductCD", upper=True),
        **{f: label_or_missing(c) for f, c in text.items()},
        "amount_bucket": amount_bucket("TransactionAmt"),
        "card_seen": F.lit("known"),
    }
    both = _value_counts(tx, of_tx, "tx_count").join(
        _value_counts(seen, of_requests, "request_count"), ["field", "value"], "full"
    ).fillna(0, ["tx_count", "request_count"])
    # One row per distinct value is left.
    field = Window.partitionBy("field")

    def share(count: str) -> Column:
        total = F.sum(count).over(field)
        return F.when(total > 0, F.col(count) / total).otherwise(F.lit(0.0))

    shares = both.withColumns({"tx_share": share("tx_count"), "request_share": share("request_count")})
    distance = F.sum(F.abs(F.col("request_share") - F.col("tx_share"))).over(field) / 2
    return shares.withColumn("field_distance", distance)
