"""Feature, split and rule-study jobs over the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import features, history
from cardrisk.operators.patterns import card_amount_stats
from cardrisk.plans.patterns import card_statistics
from cardrisk.session import work_path
from cardrisk.sources.sinks import input_signature, write_table_once
from cardrisk.sources.tables import table_path, tasks_for, transactions

# Columns the rule jobs read (the scan and the de-duplication use only these).
RULE_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]
STUDY_COLUMNS = [*RULE_COLUMNS, "isFraud", "card1", "TransactionAmt"]


def split_transactions(
    spark: SparkSession, data_dir: str, validation_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Transactions once per id with their train/validation split, written once per input.

    Every split-dependent job (card statistics, features, training) reads the same
    stored split, so the split and its de-duplication run once.
    """
    tx = transactions(spark, data_dir, [*STUDY_COLUMNS, "TransactionDT"])
    split = features.stratified_split(tx, validation_share, seed)
    signature = input_signature(spark, [table_path(data_dir, "transactions")])
    return write_table_once(spark, split, work_path(spark, "split", signature, validation_share, seed))


def train_card_statistics(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Amount statistics of every card over the train rows only, written once per input."""
    stats = card_amount_stats(features.train_rows(split_transactions(spark, data_dir, 0.2, seed)))
    signature = input_signature(spark, [table_path(data_dir, "transactions")])
    return write_table_once(spark, stats, work_path(spark, "train_card_statistics", signature, seed))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six binary risk flags per transaction."""
    return features.rule_flags(transactions(spark, data_dir, RULE_COLUMNS))


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit counts, fraud rate and fraud caught per candidate rule."""
    return features.rule_hits(
        transactions(spark, data_dir, STUDY_COLUMNS), card_statistics(spark, data_dir)
    )


def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate rules with their signal, measured fraud rate and intended use."""
    return features.rule_catalog(
        spark, transactions(spark, data_dir, STUDY_COLUMNS), card_statistics(spark, data_dir)
    )


def stratified_split(
    spark: SparkSession, data_dir: str, validation_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Seeded 80/20 split keeping the fraud share in both parts."""
    return split_transactions(spark, data_dir, validation_share, seed).select(
        "TransactionID", "isFraud", "split"
    )


def train_card_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-only amount statistics per card."""
    return features.train_card_baseline(split_transactions(spark, data_dir))


def card_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-only transaction count per card and its log."""
    return features.card_txn_count(split_transactions(spark, data_dir))


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table used for training and scoring."""
    tasks = tasks_for(spark, data_dir, "transactions")
    return features.feature_frame(
        split_transactions(spark, data_dir), train_card_statistics(spark, data_dir), partitions=tasks
    )


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's card as it was known just before, for training without hindsight."""
    columns = ["card1", "TransactionDT", "TransactionAmt"]
    return history.card_history_features(transactions(spark, data_dir, columns))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the train rows."""
    return features.class_weights(split_transactions(spark, data_dir))


def feature_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each candidate feature per class."""
    return features.feature_class_means(
        transactions(spark, data_dir, STUDY_COLUMNS), card_statistics(spark, data_dir)
    )


def rule_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share-of-signals rule score evaluated at three thresholds."""
    return features.rule_score_evaluation(
        transactions(spark, data_dir, STUDY_COLUMNS), card_statistics(spark, data_dir)
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------

RULE_FLAGS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT TransactionID,
       CASE WHEN NULLIF(UPPER(TRIM(ProductCD)), '') = 'C' THEN 1 ELSE 0 END AS productcd_c_flag,
       CASE WHEN LOWER(TRIM(card4)) = 'discover' THEN 1 ELSE 0 END AS card4_discover_flag,
       CASE WHEN LOWER(TRIM(card6)) = 'credit' THEN 1 ELSE 0 END AS card6_credit_flag,
       CASE WHEN LOWER(TRIM(P_emaildomain)) IN ('outlook.com') THEN 1 ELSE 0 END
         AS high_risk_p_email_flag,
       CASE WHEN LOWER(TRIM(R_emaildomain)) IN ('outlook.com', 'icloud.com', 'gmail.com')
            THEN 1 ELSE 0 END AS high_risk_r_email_flag,
       CASE WHEN NULLIF(TRIM(R_emaildomain), '') IS NULL THEN 1 ELSE 0 END AS missing_r_email_flag
FROM t
"""

_CANDIDATES = """
WITH t AS (SELECT DISTINCT * FROM transactions),
s AS (SELECT card1, AVG(TransactionAmt) AS a, COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS sd
      FROM t GROUP BY 1),
f AS (
  SELECT t.TransactionID, t.isFraud,
         CASE WHEN UPPER(TRIM(ProductCD)) = 'C' THEN 1 ELSE 0 END AS feat_productcd_c_flag,
         CASE WHEN LOWER(TRIM(card4)) = 'discover' THEN 1 ELSE 0 END AS feat_card4_discover_flag,
         CASE WHEN LOWER(TRIM(card6)) = 'credit' THEN 1 ELSE 0 END AS feat_card6_credit_flag,
         CASE WHEN LOWER(TRIM(P_emaildomain)) IN ('outlook.com') THEN 1 ELSE 0 END
           AS feat_high_risk_p_email_flag,
         CASE WHEN LOWER(TRIM(R_emaildomain)) IN ('outlook.com', 'icloud.com', 'gmail.com')
              THEN 1 ELSE 0 END AS feat_high_risk_r_email_flag,
         CASE WHEN NULLIF(TRIM(R_emaildomain), '') IS NULL THEN 1 ELSE 0 END
           AS feat_missing_r_email_flag,
         LN(1 + TransactionAmt) AS feat_amount_log1p,
         CASE WHEN TransactionAmt > s.a + 3 * s.sd THEN 1 ELSE 0 END
           AS feat_amount_gt_card1_avg_plus_3std,
         CASE WHEN LOWER(TRIM(P_emaildomain)) IN ('outlook.com', 'icloud.com', 'gmail.com')
                OR LOWER(TRIM(R_emaildomain)) IN ('outlook.com', 'icloud.com', 'gmail.com')
              THEN 1 ELSE 0 END AS high_risk_email_flag
  FROM t JOIN s USING (card1))
"""

FEATURE_CLASS_MEANS_SQL = _CANDIDATES + """,
l AS (
  SELECT isFraud, 'feat_productcd_c_flag' AS feature, feat_productcd_c_flag AS v FROM f
  UNION ALL SELECT isFraud, 'feat_card4_discover_flag', feat_card4_discover_flag FROM f
  UNION ALL SELECT isFraud, 'feat_card6_credit_flag', feat_card6_credit_flag FROM f
  UNION ALL SELECT isFraud, 'feat_high_risk_p_email_flag', feat_high_risk_p_email_flag FROM f
  UNION ALL SELECT isFraud, 'feat_high_risk_r_email_flag', feat_high_risk_r_email_flag FROM f
  UNION ALL SELECT isFraud, 'feat_missing_r_email_flag', feat_missing_r_email_flag FROM f
  UNION ALL SELECT isFraud, 'feat_amount_log1p', feat_amount_log1p FROM f
  UNION ALL SELECT isFraud, 'feat_amount_gt_card1_avg_plus_3std',
                   feat_amount_gt_card1_avg_plus_3std FROM f)
SELECT feature, AVG(v) FILTER (WHERE isFraud = 0) AS mean_non_fraud,
       AVG(v) FILTER (WHERE isFraud = 1) AS mean_fraud,
       AVG(v) FILTER (WHERE isFraud = 1) - AVG(v) FILTER (WHERE isFraud = 0) AS difference
FROM l GROUP BY 1
"""

RULE_HITS_SQL = _CANDIDATES + """,
l AS (
  SELECT isFraud, 'productcd_c_flag' AS rule_name, feat_productcd_c_flag AS hit FROM f
  UNION ALL SELECT isFraud, 'card4_discover_flag', feat_card4_discover_flag FROM f
  UNION ALL SELECT isFraud, 'card6_credit_flag', feat_card6_credit_flag FROM f
  UNION ALL SELECT isFraud, 'high_risk_email_flag', high_risk_email_flag FROM f
  UNION ALL SELECT isFraud, 'amount_deviation_flag', feat_amount_gt_card1_avg_plus_3std FROM f),
g AS (SELECT rule_name, SUM(hit) AS h, SUM(hit * isFraud) AS hf FROM l GROUP BY 1),
tot AS (SELECT SUM(isFraud) AS fr FROM f)
SELECT rule_name, CAST(h AS BIGINT) AS hit_count, CAST(hf AS BIGINT) AS hit_fraud_count,
       CASE WHEN h > 0 THEN ((20000 * hf + h) // (2 * h)) / 100.0 END AS hit_fraud_rate_pct,
       CASE WHEN fr > 0 THEN ((20000 * hf + fr) // (2 * fr)) / 100.0 END AS fraud_caught_pct
FROM g, tot
"""

RULE_SCORE_EVALUATION_SQL = _CANDIDATES + """,
sc AS (
  SELECT isFraud AS label,
         (feat_productcd_c_flag + feat_card4_discover_flag + feat_card6_credit_flag
          + feat_high_risk_p_email_flag + feat_high_risk_r_email_flag + feat_missing_r_email_flag
          + feat_amount_gt_card1_avg_plus_3std) / 7.0 AS score
  FROM f),
th AS (SELECT CAST(threshold AS DOUBLE) AS threshold FROM (VALUES (0.3), (0.5), (0.7)) v(threshold)),
c AS (
  SELECT threshold,
         COUNT(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
         COUNT(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
         COUNT(*) FILTER (WHERE score < threshold AND label = 1) AS fn,
         COUNT(*) FILTER (WHERE score < threshold AND label = 0) AS tn
  FROM sc, th GROUP BY 1),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c),
bys AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM sc GROUP BY 1),
auc AS (
  SELECT SUM(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0
                                  WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
         / ((SELECT SUM(pos) FROM bys) * (SELECT SUM(neg) FROM bys)) AS roc_auc
  FROM bys a, bys b)
SELECT threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1,
       (SELECT roc_auc FROM auc) AS roc_auc
FROM m
"""

CARD_HISTORY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (TransactionID) TransactionID, card1, TransactionDT, TransactionAmt
           FROM transactions),
h AS (
  SELECT *, COUNT(*) OVER w AS n, AVG(TransactionAmt) OVER w AS a, MIN(TransactionAmt) OVER w AS least,
         COALESCE(STDDEV_SAMP(TransactionAmt) OVER w, 0) AS sd
  FROM t WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (
  SELECT b.TransactionID, COUNT(*) AS recent
  FROM t b JOIN t a ON a.card1 = b.card1 AND a.TransactionDT >= b.TransactionDT - 3600
       AND (a.TransactionDT < b.TransactionDT
            OR (a.TransactionDT = b.TransactionDT AND a.TransactionID < b.TransactionID))
  GROUP BY 1)
SELECT TransactionID, card1 AS customer_proxy, n AS prior_tx_count, a AS prior_avg_amount,
       a + 3 * sd AS amount_limit,
       CASE WHEN TransactionAmt > a + 3 * sd AND TransactionAmt > least THEN 1 ELSE 0 END
         AS amount_above_limit_flag,
       COALESCE(recent, 0) AS tx_last_hour
FROM h LEFT JOIN r USING (TransactionID)
"""
