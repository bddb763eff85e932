"""Monitoring jobs: request quality per channel and daily drift of stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import monitoring
from cardrisk.plans import patterns, reports, training
from cardrisk.plans.requests import valid_requests, validated_requests
from cardrisk.session import work_path
from cardrisk.sources.exports import write_csv_once
from cardrisk.sources.sinks import input_signature
from cardrisk.sources.tables import read_model_scores, read_score_requests, table_path, transactions


def request_rejection_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection rate and most frequent rejection reason per sending channel."""
    return monitoring.request_rejection_by_client(
        validated_requests(spark, data_dir), read_score_requests(spark, data_dir)
    )


def score_drift_by_day(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Daily volume, mean and median score, and review rate per model."""
    return monitoring.score_drift_by_day(read_model_scores(spark, data_dir), threshold)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field by field, whether incoming requests look like the transactions the model learned from."""
    columns = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "TransactionAmt"]
    return monitoring.request_drift(
        valid_requests(spark, data_dir),
        transactions(spark, data_dir, columns),
        patterns.card_statistics(spark, data_dir),
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's scores read as probabilities, in ten score bins."""
    tx = transactions(spark, data_dir, ["TransactionID", "isFraud"])
    return monitoring.model_calibration(read_model_scores(spark, data_dir), tx)


def segment_rates_by_week(spark: SparkSession, data_dir: str, min_tx: int = 100) -> DataFrame:
    """Weekly fraud rates of products and e-mail domains, to see whether their risk is stable."""
    columns = ["isFraud", "TransactionDT", "ProductCD", "P_emaildomain", "R_emaildomain"]
    return monitoring.segment_rates_by_week(transactions(spark, data_dir, columns), min_tx)


# ---- reference SQL (DuckDB) -----------------------------------------------------------

SCORE_DRIFT_BY_DAY_SQL = """
WITH m AS (SELECT DISTINCT TransactionID, model_name, fraud_score, scored_at FROM model_scores
           WHERE fraud_score IS NOT NULL)
SELECT model_name, CAST(scored_at AS DATE) AS score_date, COUNT(*) AS scored_rows,
       AVG(fraud_score) AS mean_score, QUANTILE_CONT(fraud_score, 0.5) AS median_score,
       ((20000 * COUNT(*) FILTER (WHERE fraud_score >= 0.7) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS review_rate_pct
FROM m GROUP BY 1, 2
"""


def export_bi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the BI summary tables as CSV files and list what was written.

    Tables: fraud overview, product segmentation, top suspicious patterns, top
    amount outliers, and the model metrics, threshold and review-rate comparisons.
    """
    signature = input_signature(spark, [table_path(data_dir, "transactions")])
    base = work_path(spark, "bi_exports", signature)
    comparison = training.compare_models(spark, data_dir)
    tables = {
        "fraud_overview": reports.bi_fraud_overview(spark, data_dir),
        "risk_segmentation": reports.fraud_by_product(spark, data_dir),
        "top_suspicious_patterns": reports.top_suspicious_patterns(spark, data_dir),
        "sql_investigation_highlights": patterns.top_outliers(spark, data_dir),
        "ml_threshold_comparison": comparison,
        "ml_model_metrics": training.model_comparison_table(spark, data_dir, "model_metrics"),
        "ml_manual_review_comparison": training.model_comparison_table(spark, data_dir, "review_rates"),
    }
    written = []
    for name, df in tables.items():
        path = write_csv_once(spark, df, f"{base}/{name}")
        written.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(written, "table_name string, path string, row_count bigint")

MODEL_CALIBRATION_SQL = """
WITH s AS (SELECT DISTINCT TransactionID, model_name, fraud_score FROM model_scores
           WHERE fraud_score BETWEEN 0 AND 1),
t AS (SELECT DISTINCT TransactionID, isFraud FROM transactions),
j AS (SELECT model_name, fraud_score, isFraud FROM s JOIN t USING (TransactionID)),
b AS (SELECT m.model_name, CAST(i AS INT) AS i, i / 10.0::DOUBLE AS lo, (i + 1) / 10.0::DOUBLE AS hi
      FROM (SELECT DISTINCT model_name FROM j) m, range(10) r(i))
SELECT b.model_name, b.i AS bin_index, lo AS bin_low, hi AS bin_high, COUNT(fraud_score) AS row_count,
       COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_count, AVG(fraud_score) AS mean_score,
       AVG(isFraud) AS fraud_rate
FROM b LEFT JOIN j ON j.model_name = b.model_name AND fraud_score >= lo AND (fraud_score < hi OR b.i = 9)
GROUP BY ALL
"""

SEGMENT_RATES_BY_WEEK_SQL = """
WITH t AS (SELECT DISTINCT ON (TransactionID) * FROM transactions),
v AS (SELECT 'ProductCD' AS dimension, upper(trim(ProductCD)) AS value, TransactionDT, isFraud FROM t
      UNION ALL SELECT 'P_emaildomain', coalesce(nullif(lower(trim(P_emaildomain)), ''), 'missing'), TransactionDT, isFraud FROM t
      UNION ALL SELECT 'R_emaildomain', coalesce(nullif(lower(trim(R_emaildomain)), ''), 'missing'), TransactionDT, isFraud FROM t),
a AS (SELECT dimension, value, COUNT(*) AS n, SUM(isFraud) AS f FROM v GROUP BY 1, 2)
SELECT v.dimension, v.value, TransactionDT // 604800 AS week, COUNT(*) AS tx_count,
       CAST(SUM(isFraud) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(isFraud) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS fraud_rate_pct,
       ((20000 * any_value(f) + any_value(n)) // (2 * any_value(n))) / 100.0 AS all_weeks_rate_pct
FROM v JOIN a ON a.dimension = v.dimension AND a.value IS NOT DISTINCT FROM v.value
WHERE v.dimension = 'ProductCD' OR n >= 100
GROUP BY 1, 2, 3
"""
