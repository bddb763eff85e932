"""Per-card and per-device suspicious-pattern jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import patterns
from cardrisk.session import work_path
from cardrisk.sources.sinks import input_signature, write_table_once
from cardrisk.sources.tables import identity, read_transactions, table_path, tasks_for, transactions

# Columns the jobs read (the scan and the de-duplication use only these).
CARD_COLUMNS = ["card1", "TransactionAmt", "isFraud"]
AMOUNT_COLUMNS = ["card1", "TransactionAmt"]
DEVICE_COLUMNS = ["DeviceType", "DeviceInfo"]


def card_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and fraud statistics of every card, written once per input."""
    stats = patterns.card_amount_stats(transactions(spark, data_dir, CARD_COLUMNS))
    signature = input_signature(spark, [table_path(data_dir, "transactions")])
    return write_table_once(spark, stats, work_path(spark, "card_statistics", signature))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card proxy: volume, total and average amount, fraud count."""
    return patterns.customer_metrics(transactions(spark, data_dir, CARD_COLUMNS))


def enrich_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with DeviceType and DeviceInfo, written as the enriched table."""
    df = patterns.enrich_identity(transactions(spark, data_dir), identity(spark, data_dir, DEVICE_COLUMNS))
    sources = [table_path(data_dir, "transactions"), table_path(data_dir, "identity")]
    base = work_path(spark, "enriched_transactions", input_signature(spark, sources))
    return write_table_once(spark, df, base)


def device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key: volume, amounts, fraud and distinct cards."""
    return patterns.device_metrics(
        transactions(spark, data_dir, CARD_COLUMNS), identity(spark, data_dir, DEVICE_COLUMNS)
    )


def hourly_velocity(spark: SparkSession, data_dir: str, min_tx: int = 5) -> DataFrame:
    """(card, relative hour) pairs with at least min_tx transactions."""
    return patterns.hourly_velocity(
        transactions(spark, data_dir, ["card1", "TransactionDT", "TransactionAmt"]), min_tx
    )


def customer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card amount baseline with the mean + 3 deviations threshold."""
    return patterns.customer_baseline(card_statistics(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Transactions above their card's mean + k sample deviations."""
    return patterns.amount_outliers(
        transactions(spark, data_dir, AMOUNT_COLUMNS), card_statistics(spark, data_dir), k
    )


def top_outliers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n largest amount outliers, rounded for display."""
    return patterns.top_outliers(
        transactions(spark, data_dir, AMOUNT_COLUMNS), card_statistics(spark, data_dir), n
    )


def many_devices(spark: SparkSession, data_dir: str, min_devices: int = 3) -> DataFrame:
    """Cards seen on at least min_devices device keys."""
    return patterns.many_devices(
        transactions(spark, data_dir, ["card1"]), identity(spark, data_dir, DEVICE_COLUMNS), min_devices
    )


def shared_devices(spark: SparkSession, data_dir: str, min_customers: int = 3) -> DataFrame:
    """Device keys used by at least min_customers cards."""
    return patterns.shared_devices(
        transactions(spark, data_dir, ["card1"]), identity(spark, data_dir, DEVICE_COLUMNS), min_customers
    )


def region_changes(spark: SparkSession, data_dir: str, max_gap: int = 3600) -> DataFrame:
    """Consecutive transactions of a card in different regions within max_gap seconds.

    Copies are dropped inside the same (card, time block) shuffle the sequence needs.
    """
    tasks = tasks_for(spark, data_dir, "transactions")
    return patterns.region_changes(read_transactions(spark, data_dir), max_gap, dedup=True, partitions=tasks)


def prev_txn_gap(spark: SparkSession, data_dir: str, fast_seconds: int = 60) -> DataFrame:
    """Seconds since the card's previous transaction, fast-repeat flag and log gap."""
    tasks = tasks_for(spark, data_dir, "transactions")
    return patterns.prev_txn_gap(read_transactions(spark, data_dir), fast_seconds, dedup=True, partitions=tasks)


def card_session_bursts(spark: SparkSession, data_dir: str, max_gap: int = 3600) -> DataFrame:
    """Each card's sessions of payments in quick succession, with their length and amount."""
    columns = ["card1", "TransactionDT", "TransactionAmt"]
    return patterns.card_session_bursts(transactions(spark, data_dir, columns), max_gap)


def suspicious_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which suspicious patterns fire for each card."""
    return patterns.suspicious_customer_summary(
        transactions(spark, data_dir, [*CARD_COLUMNS, "TransactionDT", "addr1"]),
        identity(spark, data_dir, DEVICE_COLUMNS),
        card_statistics(spark, data_dir),
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------

CUSTOMER_METRICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT card1 AS customer_proxy, COUNT(*) AS tx_count, SUM(TransactionAmt) AS total_amount,
       AVG(TransactionAmt) AS avg_amount, CAST(SUM(isFraud) AS BIGINT) AS fraud_tx_count
FROM t GROUP BY 1
"""

CARD_SESSION_BURSTS_SQL = """
WITH t AS (SELECT DISTINCT ON (TransactionID) * FROM transactions),
g AS (SELECT *, TransactionDT - lag(TransactionDT) OVER w AS gap FROM t
      WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID)),
s AS (SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap >= 3600)
             OVER (PARTITION BY card1 ORDER BY TransactionDT, TransactionID) AS session FROM g)
SELECT card1 AS customer_proxy, MIN(TransactionDT) AS session_start, MAX(TransactionDT) AS session_end,
       MAX(TransactionDT) - MIN(TransactionDT) AS duration_seconds, COUNT(*) AS tx_count,
       SUM(TransactionAmt) AS total_amount, COUNT(*) FILTER (WHERE gap < 60) AS fast_repeat_count
FROM s GROUP BY card1, session
"""

ENRICH_IDENTITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT DISTINCT TransactionID, DeviceType, DeviceInfo FROM identity)
SELECT t.*, i.DeviceType, i.DeviceInfo FROM t LEFT JOIN i USING (TransactionID)
"""

DEVICE_METRICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT DISTINCT * FROM identity),
d AS (
  SELECT t.*, COALESCE(NULLIF(LOWER(TRIM(i.DeviceType)), ''), 'unknown_type') || '|' ||
              COALESCE(NULLIF(LOWER(TRIM(i.DeviceInfo)), ''), 'unknown_device') AS device_key
  FROM t LEFT JOIN i USING (TransactionID))
SELECT device_key, COUNT(*) AS tx_count, SUM(TransactionAmt) AS total_amount,
       AVG(TransactionAmt) AS avg_amount, CAST(SUM(isFraud) AS BIGINT) AS fraud_tx_count,
       COUNT(DISTINCT card1) AS distinct_customer_proxies
FROM d GROUP BY 1
"""

HOURLY_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT card1 AS customer_proxy, CAST(FLOOR(TransactionDT / 3600) AS BIGINT) AS hour_bucket,
       COUNT(*) AS tx_count, SUM(TransactionAmt) AS total_amount
FROM t GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

CUSTOMER_BASELINE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT card1 AS customer_proxy, COUNT(*) AS tx_count, AVG(TransactionAmt) AS avg_amount,
       COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS std_amount,
       AVG(TransactionAmt) + 3 * COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS threshold_amount,
       MAX(TransactionAmt) AS max_amount
FROM t GROUP BY 1
"""

AMOUNT_OUTLIERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
s AS (SELECT card1, AVG(TransactionAmt) AS a, COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS sd
      FROM t GROUP BY 1)
SELECT t.TransactionID, t.card1 AS customer_proxy, t.TransactionAmt, s.a AS avg_amount,
       s.sd AS std_amount
FROM t JOIN s USING (card1) WHERE t.TransactionAmt > s.a + 3 * s.sd
"""

TOP_OUTLIERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
s AS (SELECT card1, AVG(TransactionAmt) AS a, COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS sd
      FROM t GROUP BY 1),
o AS (SELECT t.TransactionID, t.card1, t.TransactionAmt, s.a, s.sd
      FROM t JOIN s USING (card1) WHERE t.TransactionAmt > s.a + 3 * s.sd)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY TransactionAmt DESC, TransactionID) AS rank,
         TransactionID, card1 AS customer_proxy, ROUND(TransactionAmt, 2) AS transaction_amount,
         ROUND(a, 2) AS avg_amount, ROUND(sd, 2) AS std_amount,
         ROUND(a + 3 * sd, 2) AS threshold_amount
  FROM o)
WHERE rank <= 20
"""

MANY_DEVICES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT DISTINCT * FROM identity),
d AS (
  SELECT t.card1, COALESCE(NULLIF(LOWER(TRIM(i.DeviceType)), ''), 'unknown_type') || '|' ||
                  COALESCE(NULLIF(LOWER(TRIM(i.DeviceInfo)), ''), 'unknown_device') AS device_key
  FROM t LEFT JOIN i USING (TransactionID))
SELECT card1 AS customer_proxy, COUNT(DISTINCT device_key) AS distinct_devices,
       COUNT(*) AS tx_count
FROM d GROUP BY 1 HAVING COUNT(DISTINCT device_key) >= 3
"""

SHARED_DEVICES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT DISTINCT * FROM identity),
d AS (
  SELECT t.card1, COALESCE(NULLIF(LOWER(TRIM(i.DeviceType)), ''), 'unknown_type') || '|' ||
                  COALESCE(NULLIF(LOWER(TRIM(i.DeviceInfo)), ''), 'unknown_device') AS device_key
  FROM t LEFT JOIN i USING (TransactionID))
SELECT device_key, COUNT(DISTINCT card1) AS distinct_customer_proxies, COUNT(*) AS tx_count
FROM d GROUP BY 1 HAVING COUNT(DISTINCT card1) >= 3
"""

REGION_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
l AS (
  SELECT card1, TransactionID, TransactionDT, addr1,
         LAG(addr1) OVER w AS prev_region, TransactionDT - LAG(TransactionDT) OVER w AS d
  FROM t WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID))
SELECT card1 AS customer_proxy, TransactionID, TransactionDT, addr1 AS region_proxy,
       prev_region, d AS dt_delta_seconds
FROM l
WHERE addr1 IS NOT NULL AND prev_region IS NOT NULL AND addr1 <> prev_region AND d <= 3600
"""

PREV_TXN_GAP_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
l AS (
  SELECT TransactionID, card1, TransactionDT,
         CASE WHEN LAG(TransactionDT) OVER w IS NOT NULL
              THEN GREATEST(TransactionDT - LAG(TransactionDT) OVER w, 0) END AS g
  FROM t WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID))
SELECT TransactionID, card1 AS customer_proxy, TransactionDT, g AS gap_seconds,
       CASE WHEN g < 60 THEN 1 ELSE 0 END AS fast_repeat_flag,
       COALESCE(LN(1 + g), 0.0) AS gap_log1p
FROM l
"""

SUSPICIOUS_CUSTOMER_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT DISTINCT * FROM identity),
base AS (
  SELECT t.card1, COUNT(*) AS tx_count, CAST(SUM(t.isFraud) AS BIGINT) AS fraud_tx_count,
         COUNT(DISTINCT COALESCE(NULLIF(LOWER(TRIM(i.DeviceType)), ''), 'unknown_type') || '|' ||
               COALESCE(NULLIF(LOWER(TRIM(i.DeviceInfo)), ''), 'unknown_device'))
           AS distinct_devices
  FROM t LEFT JOIN i USING (TransactionID) GROUP BY 1),
bursts AS (
  SELECT card1, COUNT(*) AS burst_hours FROM (
    SELECT card1, FLOOR(TransactionDT / 3600) AS h FROM t GROUP BY 1, 2 HAVING COUNT(*) >= 5)
  GROUP BY 1),
s AS (SELECT card1, AVG(TransactionAmt) AS a, COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS sd
      FROM t GROUP BY 1),
outl AS (SELECT t.card1, COUNT(*) AS outlier_count FROM t JOIN s USING (card1)
         WHERE t.TransactionAmt > s.a + 3 * s.sd GROUP BY 1),
l AS (
  SELECT card1, addr1, LAG(addr1) OVER w AS p, TransactionDT - LAG(TransactionDT) OVER w AS d
  FROM t WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID)),
seq AS (
  SELECT card1,
         COUNT(*) FILTER (WHERE addr1 IS NOT NULL AND p IS NOT NULL AND addr1 <> p AND d <= 3600)
           AS region_change_count,
         COUNT(*) FILTER (WHERE d IS NOT NULL AND GREATEST(d, 0) < 60) AS fast_repeat_count
  FROM l GROUP BY 1),
j AS (
  SELECT base.card1, tx_count, fraud_tx_count, COALESCE(burst_hours, 0) AS burst_hours,
         COALESCE(outlier_count, 0) AS outlier_count, distinct_devices,
         distinct_devices >= 3 AS many_devices_flag,
         COALESCE(region_change_count, 0) AS region_change_count,
         COALESCE(fast_repeat_count, 0) AS fast_repeat_count
  FROM base LEFT JOIN bursts USING (card1) LEFT JOIN outl USING (card1) LEFT JOIN seq USING (card1))
SELECT card1 AS customer_proxy, tx_count, fraud_tx_count, CAST(burst_hours AS BIGINT) AS burst_hours,
       CAST(outlier_count AS BIGINT) AS outlier_count, distinct_devices, many_devices_flag,
       CAST(region_change_count AS BIGINT) AS region_change_count,
       CAST(fast_repeat_count AS BIGINT) AS fast_repeat_count,
       CAST((burst_hours > 0)::INT + (outlier_count > 0)::INT + many_devices_flag::INT
            + (region_change_count > 0)::INT + (fast_repeat_count > 0)::INT AS INTEGER)
         AS pattern_count
FROM j WHERE burst_hours > 0 OR outlier_count > 0 OR many_devices_flag
          OR region_change_count > 0 OR fast_repeat_count > 0
"""
