"""Evaluation jobs over the stored validation scores of earlier model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import evaluate
from cardrisk.sources.tables import read_model_scores, tasks_for, transactions


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores once per (TransactionID, model_name) with labels."""
    tasks = tasks_for(spark, data_dir, "model_scores")
    return evaluate.labelled_scores(
        read_model_scores(spark, data_dir), transactions(spark, data_dir, ["isFraud"]), tasks
    )


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Actual x predicted counts per model at one threshold."""
    return evaluate.confusion_matrix(validation_scores(spark, data_dir), threshold)


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Precision, recall, F1 and ROC AUC per model at the decision threshold."""
    return evaluate.binary_metrics(validation_scores(spark, data_dir), threshold)


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = (0.3, 0.5, 0.7)
) -> DataFrame:
    """Metrics, confusion counts and review rate per model and threshold."""
    return evaluate.threshold_sweep(validation_scores(spark, data_dir), list(thresholds))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware ROC AUC per model."""
    return evaluate.roc_auc(validation_scores(spark, data_dir), ["model_name"])


def review_capacity_plan(
    spark: SparkSession, data_dir: str, capacities: tuple[float, ...] = (0.01, 0.02, 0.05, 0.1)
) -> DataFrame:
    """For each share of payments that can be reviewed: the score to review from, and what it catches."""
    tx = transactions(spark, data_dir, ["isFraud", "TransactionAmt"])
    tasks = tasks_for(spark, data_dir, "model_scores")
    scored = evaluate.labelled_scores(read_model_scores(spark, data_dir), tx, tasks)
    amounts = tx.select("TransactionID", F.col("TransactionAmt").alias("amount"))
    return evaluate.review_capacity(scored.join(amounts, "TransactionID"), list(capacities))


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class and averaged precision, recall, F1, support per model."""
    return evaluate.classification_report(validation_scores(spark, data_dir), threshold)


def model_metric_delta(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Metrics as rows, models as columns, random forest minus logistic regression."""
    return evaluate.model_metric_delta(validation_scores(spark, data_dir), threshold)


def review_rate_pivot(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = (0.3, 0.5, 0.7)
) -> DataFrame:
    """Manual review rate per threshold, models side by side."""
    return evaluate.review_rate_pivot(validation_scores(spark, data_dir), list(thresholds))


def risk_decision(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Risk label and review decision for every stored score."""
    return evaluate.risk_decision(read_model_scores(spark, data_dir), threshold)


def approx_roc_auc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC AUC per model from a fixed number of score bins."""
    return evaluate.binned_roc_auc(validation_scores(spark, data_dir), ["model_name"], bins)


# ---- reference SQL (DuckDB) -----------------------------------------------------------
# `s` is every stored score once per (TransactionID, model_name), non-null, with a label.

CONFUSION_MATRIX_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud FROM transactions),
m AS (SELECT DISTINCT TransactionID, model_name, fraud_score FROM model_scores
      WHERE fraud_score IS NOT NULL),
s AS (SELECT m.model_name, m.fraud_score AS score, t.isFraud AS label
      FROM m JOIN t USING (TransactionID)),
cells AS (SELECT DISTINCT model_name, a.actual, p.predicted
          FROM s, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.model_name, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       (SELECT COUNT(*) FROM s WHERE s.model_name = c.model_name AND s.label = c.actual
          AND (CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END) = c.predicted) AS row_count
FROM cells c
"""

_COUNTS = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud FROM transactions),
m AS (SELECT DISTINCT TransactionID, model_name, fraud_score FROM model_scores
      WHERE fraud_score IS NOT NULL),
s AS (SELECT m.model_name, m.fraud_score AS score, t.isFraud AS label
      FROM m JOIN t USING (TransactionID)),
th AS (SELECT CAST(threshold AS DOUBLE) AS threshold FROM (VALUES {thresholds}) v(threshold)),
c AS (
  SELECT model_name, threshold,
         COUNT(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
         COUNT(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
         COUNT(*) FILTER (WHERE score < threshold AND label = 1) AS fn,
         COUNT(*) FILTER (WHERE score < threshold AND label = 0) AS tn
  FROM s, th GROUP BY 1, 2),
mt AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c),
mf AS (SELECT *, CASE WHEN precision + recall > 0
                      THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
       FROM mt),
pairs AS (
  SELECT a.model_name, SUM(CASE WHEN a.score > b.score THEN 1.0
                                WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM s a JOIN s b ON a.model_name = b.model_name AND a.label = 1 AND b.label = 0
  GROUP BY 1),
auc AS (
  SELECT model_name, SUM(label) AS positives, SUM(1 - label) AS negatives FROM s GROUP BY 1)
"""

THRESHOLD_SWEEP_SQL = _COUNTS.format(thresholds="(0.3), (0.5), (0.7)") + """
SELECT model_name, threshold, precision, recall, f1, tp + fp AS predicted_fraud_count,
       ((20000 * (tp + fp) + (tp + fp + fn + tn)) // (2 * (tp + fp + fn + tn))) / 100.0
         AS manual_review_rate_pct,
       tp, fp, fn, tn
FROM mf
"""

BINARY_METRICS_SQL = _COUNTS.format(thresholds="(0.7)") + """
SELECT mf.model_name, mf.threshold, ROUND(precision, 6) AS precision, ROUND(recall, 6) AS recall,
       ROUND(f1, 6) AS f1,
       ROUND(CASE WHEN positives > 0 AND negatives > 0
                  THEN COALESCE(wins, 0) / (positives * negatives) END, 6) AS roc_auc
FROM mf JOIN auc USING (model_name) LEFT JOIN pairs USING (model_name)
"""

ROC_AUC_SQL = _COUNTS.format(thresholds="(0.5)") + """
SELECT model_name, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN COALESCE(wins, 0) / (positives * negatives) END AS roc_auc
FROM auc LEFT JOIN pairs USING (model_name)
"""

CLASSIFICATION_REPORT_SQL = _COUNTS.format(thresholds="(0.5)") + """,
k AS (
  SELECT model_name,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
         precision AS p1, recall AS r1, f1 AS f1_1, tn + fp AS s0, tp + fn AS s1
  FROM mf),
k2 AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0 FROM k)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM k2
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1 FROM k2
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1
  FROM k2
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1),
  (r0 * s0 + r1 * s1) / (s0 + s1), (f1_0 * s0 + f1_1 * s1) / (s0 + s1), s0 + s1 FROM k2
"""

MODEL_METRIC_DELTA_SQL = _COUNTS.format(thresholds="(0.5)") + """,
v AS (
  SELECT mf.model_name, precision, recall, f1,
         CASE WHEN positives > 0 AND negatives > 0
              THEN COALESCE(wins, 0) / (positives * negatives) END AS roc_auc
  FROM mf JOIN auc USING (model_name) LEFT JOIN pairs USING (model_name)),
l AS (
  SELECT model_name, 'precision' AS metric, precision AS value FROM v
  UNION ALL SELECT model_name, 'recall', recall FROM v
  UNION ALL SELECT model_name, 'f1', f1 FROM v
  UNION ALL SELECT model_name, 'roc_auc', roc_auc FROM v),
names AS (SELECT * FROM (VALUES ('precision'), ('recall'), ('f1'), ('roc_auc')) n(metric))
SELECT names.metric,
       MAX(CASE WHEN model_name = 'logistic_regression' THEN value END) AS logistic_regression,
       MAX(CASE WHEN model_name = 'random_forest' THEN value END) AS random_forest,
       MAX(CASE WHEN model_name = 'random_forest' THEN value END)
         - MAX(CASE WHEN model_name = 'logistic_regression' THEN value END) AS delta_rf_minus_logreg
FROM names JOIN l USING (metric) GROUP BY 1
"""

REVIEW_RATE_PIVOT_SQL = _COUNTS.format(thresholds="(0.3), (0.5), (0.7)") + """,
r AS (SELECT model_name, threshold,
             ((20000 * (tp + fp) + (tp + fp + fn + tn)) // (2 * (tp + fp + fn + tn))) / 100.0 AS rate
      FROM c)
SELECT threshold,
       MAX(CASE WHEN model_name = 'logistic_regression' THEN rate END) AS logistic_regression,
       MAX(CASE WHEN model_name = 'random_forest' THEN rate END) AS random_forest,
       MAX(CASE WHEN model_name = 'random_forest' THEN rate END)
         - MAX(CASE WHEN model_name = 'logistic_regression' THEN rate END) AS delta_rf_minus_logreg
FROM r GROUP BY 1
"""

RISK_DECISION_SQL = """
WITH m AS (SELECT DISTINCT TransactionID, model_name, fraud_score FROM model_scores
           WHERE fraud_score IS NOT NULL)
SELECT TransactionID, model_name, fraud_score, CAST(0.7 AS DOUBLE) AS threshold_used,
       CASE WHEN fraud_score >= GREATEST(0.7 + 0.15, 0.85) THEN 'high'
            WHEN fraud_score >= 0.7 THEN 'medium' ELSE 'low' END AS risk_label,
       fraud_score >= 0.7 AS needs_manual_review
FROM m
"""

REVIEW_CAPACITY_PLAN_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud, TransactionAmt FROM transactions),
s AS (SELECT DISTINCT TransactionID, model_name, fraud_score FROM model_scores WHERE fraud_score IS NOT NULL),
v AS (SELECT *, COUNT(*) OVER (PARTITION BY model_name ORDER BY fraud_score DESC) AS reached,
             COUNT(*) OVER (PARTITION BY model_name) AS n FROM s JOIN t USING (TransactionID)),
c AS (SELECT model_name, capacity, SUM(isFraud) AS fraud, MIN(fraud_score) FILTER (reached <= capacity * n) AS cut_score,
             COUNT(*) FILTER (reached <= capacity * n) AS reviewed_count,
             COUNT(*) FILTER (reached <= capacity * n AND isFraud = 1) AS fraud_caught_count,
             COALESCE(SUM(TransactionAmt) FILTER (reached <= capacity * n AND isFraud = 1), 0.0) AS fraud_caught_amount
      FROM v, (VALUES (0.01), (0.02), (0.05), (0.1)) AS k(capacity) GROUP BY 1, 2)
SELECT model_name, CAST(capacity AS DOUBLE) AS capacity, cut_score, reviewed_count, fraud_caught_count,
       CASE WHEN fraud > 0 THEN ((20000 * fraud_caught_count + fraud) // (2 * fraud)) / 100.0 END AS fraud_caught_pct,
       fraud_caught_amount
FROM c
"""
