"""Segment reports and dataset profiles over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import profile, segments
from cardrisk.sources.tables import (
    identity,
    read_table,
    require_table_columns,
    table_path,
    transactions,
)

# Columns each family of reports reads (the scan and the de-duplication use only these).
TEXT_COLUMNS = ["isFraud", "ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]
REGION_COLUMNS = ["isFraud", "addr1", "ProductCD"]
SUMMARY_COLUMNS = ["isFraud", "TransactionAmt", "card1"]


# ---- segment reports -------------------------------------------------------------

def fraud_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per normalized ProductCD."""
    return segments.fraud_by_product(transactions(spark, data_dir, ["isFraud", "ProductCD"]))


def fraud_by_card4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per normalized card network."""
    return segments.fraud_by_card4(transactions(spark, data_dir, ["isFraud", "card4"]))


def fraud_by_card6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per normalized card type."""
    return segments.fraud_by_card6(transactions(spark, data_dir, ["isFraud", "card6"]))


def fraud_by_p_email(spark: SparkSession, data_dir: str, min_tx: int = 100) -> DataFrame:
    """Fraud rate per purchaser domain with at least min_tx transactions."""
    return segments.fraud_by_p_email(transactions(spark, data_dir, ["isFraud", "P_emaildomain"]), min_tx)


def fraud_by_r_email(spark: SparkSession, data_dir: str, min_tx: int = 100) -> DataFrame:
    """Fraud rate per recipient domain with at least min_tx transactions."""
    return segments.fraud_by_r_email(transactions(spark, data_dir, ["isFraud", "R_emaildomain"]), min_tx)


def fraud_by_amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per amount band."""
    return segments.fraud_by_amount_bucket(transactions(spark, data_dir, ["isFraud", "TransactionAmt"]))


def region_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and fraud rate per (region, product) pair."""
    return segments.region_product_metrics(transactions(spark, data_dir, REGION_COLUMNS))


def region_product_suspicious(spark: SparkSession, data_dir: str, min_tx: int = 20) -> DataFrame:
    """(region, product) pairs with enough volume for review."""
    return segments.region_product_suspicious(transactions(spark, data_dir, REGION_COLUMNS), min_tx)


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, fraud transactions and the fraud rate to 2 and 4 decimals."""
    return segments.overall_fraud_rate(transactions(spark, data_dir, ["isFraud"]))


def r_email_top(spark: SparkSession, data_dir: str, min_tx: int = 100, n: int = 12) -> DataFrame:
    """Top n riskiest recipient domains, missing shown as a label."""
    return segments.r_email_top(transactions(spark, data_dir, ["isFraud", "R_emaildomain"]), min_tx, n)


def top_suspicious_patterns(
    spark: SparkSession, data_dir: str, n: int = 20, min_tx: int = 100
) -> DataFrame:
    """Top n segments by fraud rate across product and both email domains."""
    return segments.top_suspicious_patterns(transactions(spark, data_dir, TEXT_COLUMNS), n, min_tx)


def pinned_segment(
    spark: SparkSession,
    data_dir: str,
    column: str = "ProductCD",
    value: str | None = "C",
    n: int = 10,
) -> DataFrame:
    """Segment table with the chosen segment pinned first and the portfolio rate."""
    return segments.pinned_segment(
        spark, transactions(spark, data_dir, ["isFraud", column]), column, value, n
    )


def segment_risk_report(spark: SparkSession, data_dir: str, min_tx: int = 100) -> DataFrame:
    """All segment dimensions in one table with lift over the portfolio."""
    return segments.segment_risk_report(
        transactions(spark, data_dir, [*TEXT_COLUMNS, "TransactionAmt"]), min_tx
    )


# ---- profiles ----------------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns as stored, stored rows and distinct ids of transactions and identity."""
    return profile.table_shape(
        {
            "transactions": spark.read.parquet(table_path(data_dir, "transactions")),
            "identity": spark.read.parquet(table_path(data_dir, "identity")),
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every stored transactions column."""
    return profile.column_profile(spark.read.parquet(table_path(data_dir, "transactions")))


def check_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse incomplete source tables; count copies and ids that match no transaction."""
    names = list(profile.TABLE_KEYS)
    require_table_columns(spark, data_dir, names)
    return profile.source_table_counts({n: read_table(spark, data_dir, n) for n in names})


def missing_ranking(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Transactions columns by null share, highest first."""
    return profile.missing_ranking(spark.read.parquet(table_path(data_dir, "transactions")), n)


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions with an identity record."""
    return profile.identity_coverage(transactions(spark, data_dir, []), identity(spark, data_dir, []))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value."""
    return profile.target_distribution(transactions(spark, data_dir, ["isFraud"]))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and non-fraud counts with the fraud rate."""
    return profile.class_imbalance(transactions(spark, data_dir, ["isFraud"]))


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers: volume, fraud share, average amount, customer proxies."""
    return profile.eda_summary(transactions(spark, data_dir, SUMMARY_COLUMNS))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, customer proxies, average and largest amount."""
    return profile.dataset_overview(transactions(spark, data_dir, SUMMARY_COLUMNS))


def bi_fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row fraud overview for BI export."""
    return profile.bi_fraud_overview(transactions(spark, data_dir, SUMMARY_COLUMNS))


def amount_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, mean and largest amount."""
    return profile.amount_metrics(transactions(spark, data_dir, ["TransactionAmt"]))


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and upper percentiles of the amount."""
    return profile.amount_describe(transactions(spark, data_dir, ["TransactionAmt"]))


def amount_describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics for fraud and non-fraud rows, rounded to cents."""
    return profile.amount_describe_by_class(transactions(spark, data_dir, ["isFraud", "TransactionAmt"]))


def dt_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the relative transaction time."""
    return profile.dt_describe(transactions(spark, data_dir, ["TransactionDT"]))


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width amount histogram, empty bins included."""
    return profile.amount_histogram(spark, transactions(spark, data_dir, ["TransactionAmt"]), bins)


def amount_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and points beyond them."""
    return profile.amount_boxplot_stats(transactions(spark, data_dir, ["TransactionAmt"]))


def categorical_summary(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Top values of each categorical column with fraud rates."""
    return profile.categorical_summary(transactions(spark, data_dir, TEXT_COLUMNS), None, top_n)


def time_decile_summary(spark: SparkSession, data_dir: str, q: int = 10) -> DataFrame:
    """Fraud rate over equal-frequency bins of relative time."""
    return profile.time_decile_summary(transactions(spark, data_dir, ["isFraud", "TransactionDT"]), q)


# ---- reference SQL (DuckDB; tables as views under their names) ----------------------
# `t` is the transactions table once per TransactionID. Rates are rounded half up in
# integers: floor((2 * 10^(d+2) * fraud + n) / (2 * n)) / 10^d.

FRAUD_BY_PRODUCT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT NULLIF(UPPER(TRIM(ProductCD)), '') AS ProductCD,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1
"""

FRAUD_BY_CARD4_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT NULLIF(LOWER(TRIM(card4)), '') AS card4,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1
"""

FRAUD_BY_CARD6_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT NULLIF(LOWER(TRIM(card6)), '') AS card6,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1
"""

FRAUD_BY_P_EMAIL_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT NULLIF(LOWER(TRIM(P_emaildomain)), '') AS P_emaildomain,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1 HAVING COUNT(*) >= 100
"""

FRAUD_BY_R_EMAIL_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT NULLIF(LOWER(TRIM(R_emaildomain)), '') AS R_emaildomain,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1 HAVING COUNT(*) >= 100
"""

FRAUD_BY_AMOUNT_BUCKET_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT CASE WHEN TransactionAmt < 50 THEN 'lt_50' WHEN TransactionAmt < 100 THEN '50_100'
            WHEN TransactionAmt < 500 THEN '100_500' WHEN TransactionAmt < 1000 THEN '500_1000'
            ELSE 'ge_1000' END AS amount_bucket,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1
"""

REGION_PRODUCT_METRICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT addr1 AS region_proxy, NULLIF(UPPER(TRIM(ProductCD)), '') AS product_segment,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1, 2
"""

REGION_PRODUCT_SUSPICIOUS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT addr1 AS region_proxy, NULLIF(UPPER(TRIM(ProductCD)), '') AS product_segment,
       COUNT(*) AS tx_count,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_tx_count,
       ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
         AS fraud_rate_pct
FROM t GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""

OVERALL_FRAUD_RATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
a AS (SELECT COUNT(*) AS n, SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS f FROM t)
SELECT n AS total_transactions, CAST(f AS BIGINT) AS fraud_transactions,
       ((20000 * f + n) // (2 * n)) / 100.0 AS fraud_rate_pct,
       ((2000000 * f + n) // (2 * n)) / 10000.0 AS fraud_rate_pct_4
FROM a
"""

R_EMAIL_TOP_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
s AS (
  SELECT COALESCE(NULLIF(LOWER(TRIM(R_emaildomain)), ''), 'missing') AS domain,
         COUNT(*) AS tx_count,
         ((20000 * SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0
           AS fraud_rate_pct
  FROM t GROUP BY 1 HAVING COUNT(*) >= 100)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY fraud_rate_pct DESC, tx_count DESC, domain) AS rank,
         domain, tx_count, fraud_rate_pct FROM s)
WHERE rank <= 12
"""

TOP_SUSPICIOUS_PATTERNS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
c AS (
  SELECT 'ProductCD' AS pattern_type, NULLIF(UPPER(TRIM(ProductCD)), '') AS pattern_value,
         COUNT(*) AS tx_count, SUM(isFraud) AS f
  FROM t GROUP BY 2
  UNION ALL
  SELECT 'R_emaildomain', COALESCE(NULLIF(LOWER(TRIM(R_emaildomain)), ''), 'missing'),
         COUNT(*), SUM(isFraud) FROM t GROUP BY 2 HAVING COUNT(*) >= 100
  UNION ALL
  SELECT 'P_emaildomain', COALESCE(NULLIF(LOWER(TRIM(P_emaildomain)), ''), 'missing'),
         COUNT(*), SUM(isFraud) FROM t GROUP BY 2 HAVING COUNT(*) >= 100),
r AS (SELECT *, ((20000 * f + tx_count) // (2 * tx_count)) / 100.0 AS fraud_rate_pct FROM c)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY fraud_rate_pct DESC, tx_count DESC, pattern_type,
                                     pattern_value) AS rank,
         pattern_type, pattern_value, tx_count, fraud_rate_pct FROM r)
WHERE rank <= 20
"""

PINNED_SEGMENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
s AS (
  SELECT NULLIF(UPPER(TRIM(ProductCD)), '') AS segment_value, COUNT(*) AS tx_count,
         CAST(SUM(isFraud) AS BIGINT) AS fraud_tx_count,
         ((20000 * SUM(isFraud) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS fraud_rate_pct
  FROM t GROUP BY 1),
p AS (SELECT ((20000 * SUM(isFraud) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS portfolio_rate_pct
      FROM t),
pinned AS (
  SELECT 'C' AS segment_value,
         COALESCE((SELECT tx_count FROM s WHERE segment_value = 'C'), 0) AS tx_count,
         COALESCE((SELECT fraud_tx_count FROM s WHERE segment_value = 'C'), 0) AS fraud_tx_count,
         COALESCE((SELECT fraud_rate_pct FROM s WHERE segment_value = 'C'), 0.0) AS fraud_rate_pct,
         0 AS pin),
o AS (SELECT *, 1 AS pin FROM s WHERE segment_value IS DISTINCT FROM 'C'),
u AS (SELECT * FROM pinned UNION ALL SELECT * FROM o)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY pin, fraud_rate_pct DESC, tx_count DESC,
                                     segment_value NULLS LAST) AS position,
         segment_value, tx_count, fraud_tx_count, fraud_rate_pct,
         (SELECT portfolio_rate_pct FROM p) AS portfolio_rate_pct
  FROM u)
WHERE position <= 10
"""

SEGMENT_RISK_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
pairs AS (
  SELECT 'ProductCD' AS dimension, NULLIF(UPPER(TRIM(ProductCD)), '') AS value, isFraud FROM t
  UNION ALL SELECT 'card4', COALESCE(NULLIF(LOWER(TRIM(card4)), ''), 'missing'), isFraud FROM t
  UNION ALL SELECT 'card6', COALESCE(NULLIF(LOWER(TRIM(card6)), ''), 'missing'), isFraud FROM t
  UNION ALL SELECT 'P_emaildomain', COALESCE(NULLIF(LOWER(TRIM(P_emaildomain)), ''), 'missing'),
                   isFraud FROM t
  UNION ALL SELECT 'R_emaildomain', COALESCE(NULLIF(LOWER(TRIM(R_emaildomain)), ''), 'missing'),
                   isFraud FROM t
  UNION ALL SELECT 'amount_bucket',
      CASE WHEN TransactionAmt < 50 THEN 'lt_50' WHEN TransactionAmt < 100 THEN '50_100'
           WHEN TransactionAmt < 500 THEN '100_500' WHEN TransactionAmt < 1000 THEN '500_1000'
           ELSE 'ge_1000' END, isFraud FROM t),
g AS (SELECT dimension, value, COUNT(*) AS tx_count, SUM(isFraud) AS f FROM pairs GROUP BY 1, 2),
tot AS (SELECT COUNT(*) AS n, SUM(isFraud) AS f FROM t)
SELECT dimension, value, tx_count, CAST(g.f AS BIGINT) AS fraud_tx_count,
       ((20000 * g.f + tx_count) // (2 * tx_count)) / 100.0 AS fraud_rate_pct,
       CASE WHEN tot.f > 0 THEN (g.f / tx_count) / (tot.f / tot.n) END AS lift
FROM g, tot WHERE tx_count >= 100
"""

TABLE_SHAPE_SQL = """
SELECT 'transactions' AS table_name, 13 AS column_count, COUNT(*) AS row_count,
       COUNT(DISTINCT TransactionID) AS distinct_ids FROM transactions
UNION ALL
SELECT 'identity', 6, COUNT(*), COUNT(DISTINCT TransactionID) FROM identity
"""

IDENTITY_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT TransactionID FROM transactions),
i AS (SELECT DISTINCT TransactionID FROM identity),
a AS (SELECT COUNT(*) AS n, COUNT(i.TransactionID) AS w
      FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID)
SELECT n AS transactions, w AS with_identity, ((20000 * w + n) // (2 * n)) / 100.0 AS coverage_pct
FROM a
"""

TARGET_DISTRIBUTION_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
g AS (SELECT isFraud, COUNT(*) AS row_count FROM t GROUP BY 1)
SELECT isFraud, row_count,
       ((2000000 * row_count + (SELECT COUNT(*) FROM t)) // (2 * (SELECT COUNT(*) FROM t)))
         / 10000.0 AS pct
FROM g
"""

CLASS_IMBALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
a AS (SELECT COUNT(*) AS n, SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS f,
             SUM(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS nf FROM t)
SELECT n AS total_transactions, CAST(f AS BIGINT) AS fraud_transactions,
       CAST(nf AS BIGINT) AS non_fraud_transactions,
       ((2000000 * f + n) // (2 * n)) / 10000.0 AS fraud_rate_pct
FROM a
"""

EDA_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT COUNT(*) AS total_transactions,
       ((2000000 * SUM(isFraud) + COUNT(*)) // (2 * COUNT(*))) / 10000.0 AS fraud_share_pct,
       ROUND(AVG(TransactionAmt), 2) AS avg_amount,
       COUNT(DISTINCT card1) AS customer_proxies
FROM t
"""

DATASET_OVERVIEW_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT COUNT(*) AS total_transactions, COUNT(DISTINCT card1) AS customer_proxies,
       ROUND(AVG(TransactionAmt), 2) AS avg_amount, ROUND(MAX(TransactionAmt), 2) AS max_amount
FROM t
"""

BI_FRAUD_OVERVIEW_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT COUNT(*) AS total_transactions, CAST(SUM(isFraud) AS BIGINT) AS fraud_transactions,
       ((2000000 * SUM(isFraud) + COUNT(*)) // (2 * COUNT(*))) / 10000.0 AS fraud_rate_pct,
       ROUND(AVG(TransactionAmt), 2) AS avg_transaction_amount,
       COUNT(DISTINCT card1) AS customer_proxy_count
FROM t
"""

AMOUNT_METRICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT MIN(TransactionAmt) AS min_amount, AVG(TransactionAmt) AS avg_amount,
       MAX(TransactionAmt) AS max_amount
FROM t
"""

AMOUNT_DESCRIBE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT COUNT(*) AS count, AVG(TransactionAmt) AS mean, STDDEV_SAMP(TransactionAmt) AS std,
       MIN(TransactionAmt) AS min,
       QUANTILE_CONT(TransactionAmt, 0.5) AS p50, QUANTILE_CONT(TransactionAmt, 0.75) AS p75,
       QUANTILE_CONT(TransactionAmt, 0.9) AS p90, QUANTILE_CONT(TransactionAmt, 0.95) AS p95,
       QUANTILE_CONT(TransactionAmt, 0.99) AS p99, MAX(TransactionAmt) AS max
FROM t
"""

AMOUNT_DESCRIBE_BY_CLASS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT isFraud, COUNT(*) AS count, ROUND(AVG(TransactionAmt), 2) AS mean,
       ROUND(STDDEV_SAMP(TransactionAmt), 2) AS std, ROUND(MIN(TransactionAmt), 2) AS min,
       ROUND(QUANTILE_CONT(TransactionAmt, 0.25), 2) AS p25,
       ROUND(QUANTILE_CONT(TransactionAmt, 0.5), 2) AS p50,
       ROUND(QUANTILE_CONT(TransactionAmt, 0.75), 2) AS p75,
       ROUND(MAX(TransactionAmt), 2) AS max
FROM t GROUP BY 1
"""

DT_DESCRIBE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT COUNT(*) AS count, AVG(TransactionDT) AS mean, STDDEV_SAMP(TransactionDT) AS std,
       CAST(MIN(TransactionDT) AS DOUBLE) AS min,
       QUANTILE_CONT(TransactionDT, 0.25) AS p25, QUANTILE_CONT(TransactionDT, 0.5) AS p50,
       QUANTILE_CONT(TransactionDT, 0.75) AS p75, CAST(MAX(TransactionDT) AS DOUBLE) AS max
FROM t
"""

AMOUNT_BOXPLOT_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
q AS (SELECT QUANTILE_CONT(TransactionAmt, 0.25) AS q1, QUANTILE_CONT(TransactionAmt, 0.5) AS m,
             QUANTILE_CONT(TransactionAmt, 0.75) AS q3 FROM t)
SELECT q1, m AS median, q3, q3 - q1 AS iqr,
       (SELECT MIN(TransactionAmt) FROM t WHERE TransactionAmt >= q1 - 1.5 * (q3 - q1))
         AS lower_whisker,
       (SELECT MAX(TransactionAmt) FROM t WHERE TransactionAmt <= q3 + 1.5 * (q3 - q1))
         AS upper_whisker,
       (SELECT COUNT(*) FROM t WHERE TransactionAmt < q1 - 1.5 * (q3 - q1)
                                 OR TransactionAmt > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM q
"""

CATEGORICAL_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
pairs AS (
  SELECT 'ProductCD' AS column_name, NULLIF(UPPER(TRIM(ProductCD)), '') AS value, isFraud FROM t
  UNION ALL SELECT 'card4', NULLIF(LOWER(TRIM(card4)), ''), isFraud FROM t
  UNION ALL SELECT 'card6', NULLIF(LOWER(TRIM(card6)), ''), isFraud FROM t
  UNION ALL SELECT 'P_emaildomain', NULLIF(LOWER(TRIM(P_emaildomain)), ''), isFraud FROM t
  UNION ALL SELECT 'R_emaildomain', NULLIF(LOWER(TRIM(R_emaildomain)), ''), isFraud FROM t),
g AS (SELECT column_name, value, COUNT(*) AS tx_count,
             ((20000 * SUM(isFraud) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS fraud_rate_pct
      FROM pairs GROUP BY 1, 2)
SELECT * FROM (
  SELECT column_name,
         ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY tx_count DESC, value NULLS LAST)
           AS rank,
         value, tx_count, fraud_rate_pct FROM g)
WHERE rank <= 15
"""

CHECK_SOURCE_TABLES_SQL = """
SELECT 'transactions' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT TransactionID) AS key_count,
       COUNT(*) - COUNT(DISTINCT TransactionID) AS copy_count, 0 AS unmatched_count
FROM transactions
UNION ALL
SELECT 'identity', COUNT(*), COUNT(DISTINCT TransactionID), COUNT(*) - COUNT(DISTINCT TransactionID),
       COUNT(DISTINCT TransactionID) FILTER (WHERE TransactionID NOT IN (SELECT TransactionID FROM transactions))
FROM identity
UNION ALL
SELECT 'score_requests', COUNT(*), COUNT(DISTINCT request_id), COUNT(*) - COUNT(DISTINCT request_id), NULL
FROM score_requests
UNION ALL
SELECT 'model_scores', COUNT(*), COUNT(DISTINCT (TransactionID, model_name)),
       COUNT(*) - COUNT(DISTINCT (TransactionID, model_name)),
       COUNT(DISTINCT TransactionID) FILTER (WHERE TransactionID NOT IN (SELECT TransactionID FROM transactions))
FROM model_scores
"""
