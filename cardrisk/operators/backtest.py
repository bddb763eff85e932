"""Walk-forward test of the fraud model: train on the past, test on the period that follows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import evaluate, models
from cardrisk.operators.features import SERVING_FEATURES, serving_frame, train_rows
from cardrisk.operators.patterns import card_amount_stats

SCORED_SCHEMA = "period int, score double, label int"


def with_period(tx: DataFrame, periods: int) -> DataFrame:
    """Add `period`, 0 to periods - 1: equally long stretches between the first and last time.

    A time on a cut belongs to the later period and the last time to the last one.
    """
    if periods < 1:
        raise ValueError(f"periods must be at least 1, not {periods}")
    span = tx.agg(F.min("TransactionDT").alias("first"), F.max("TransactionDT").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0
    step = (F.col("TransactionDT") - F.lit(first)) * F.lit(periods)
    whole = (step - step % F.lit(max(last - first, 1))) / F.lit(max(last - first, 1))
    period = F.when(F.col("TransactionDT") == last, periods - 1).otherwise(whole.cast("int"))
    return tx.withColumn("period", period.cast("int"))


def period_sizes(tx: DataFrame) -> list[Row]:
    """Rows, fraud rows and first and last time of every period that has any, in order."""
    sizes = tx.groupBy("period").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("isFraud") == 1).alias("fraud"),
        F.min("TransactionDT").alias("first_dt"),
        F.max("TransactionDT").alias("last_dt"),
    )
    return sorted(sizes.collect(), key=lambda s: s["period"])


def _past(sizes: list[Row], period: int) -> tuple[int, int]:
    past = [s for s in sizes if s["period"] < period]
    return sum(s["rows"] for s in past), sum(s["fraud"] for s in past)


def periods_to_test(sizes: list[Row]) -> list[Row]:
    """The periods whose past holds both classes."""
    return [s for s in sizes if 0 < _past(sizes, s["period"])[1] < _past(sizes, s["period"])[0]]


def score_period(tx: DataFrame, period: int, **forest_params) -> DataFrame:
    """Score a period's rows with a forest and card statistics of all earlier periods."""
    split = F.when(F.col("period") < period, "train").otherwise("validation")
    known = tx.where(F.col("period") <= period).withColumn("split", split)
    frame = serving_frame(known, card_amount_stats(train_rows(known)))
    frame = frame.select("TransactionID", "isFraud", "split", *SERVING_FEATURES).persist()
    try:  # the fit reads its rows several times
        model = models.fit(models.FOREST, frame, SERVING_FEATURES, **forest_params)
    finally:
        frame.unpersist()
    return models.validation_scores(model, frame).select(
        F.lit(period).alias("period"),
        F.col("fraud_score").alias("score"),
        F.col("isFraud").cast("int").alias("label"),
    )


def period_metrics(
    spark: SparkSession, sizes: list[Row], scored: list[DataFrame], threshold: float
) -> DataFrame:
    """One row per tested period: its span and sizes, and how its model did at the threshold."""
    rows = reduce(DataFrame.unionByName, scored, spark.createDataFrame([], SCORED_SCHEMA))
    about = spark.createDataFrame(
        [(s["period"], s["first_dt"], s["last_dt"], _past(sizes, s["period"])[0]) for s in sizes],
        "period int, first_dt bigint, last_dt bigint, train_rows bigint",
    )
    counts = evaluate.threshold_counts(rows, ["period"], [threshold]).withColumns(evaluate.precision_recall_f1())
    auc = evaluate.roc_auc(rows, ["period"]).select("period", "roc_auc")
    tested = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.join(auc, "period").join(about, "period").select(
        "period",
        "first_dt",
        "last_dt",
        "train_rows",
        tested.alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_fraud_rows"),
        "precision",
        "recall",
        "f1",
        "roc_auc",
        (F.lit(100.0) * (F.col("tp") + F.col("fp")) / tested).alias("manual_review_rate_pct"),
    )
