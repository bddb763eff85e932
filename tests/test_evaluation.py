"""Evaluation operators against brute force on made-up scores with ties."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cardrisk.operators.evaluate import (
    binned_roc_auc,
    classification_report,
    risk_label,
    roc_auc,
    threshold_counts,
)


def _scores(spark, seed=3, n=800):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        label = 1 if rng.random() < 0.1 else 0
        score = round(min(max(rng.gauss(0.6 if label else 0.4, 0.2), 0.0), 1.0), 2)  # many ties
        rows.append(("m" if rng.random() < 0.5 else "k", score, label))
    return rows, spark.createDataFrame(rows, "model_name string, score double, label int")


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_equals_pair_count(spark):
    rows, df = _scores(spark)
    got = {r.model_name: r.roc_auc for r in roc_auc(df, ["model_name"]).collect()}
    for m in ["m", "k"]:
        expected = _brute_auc([(s, y) for mm, s, y in rows if mm == m])
        assert math.isclose(got[m], expected, rel_tol=1e-12)


def test_auc_small_buckets_and_monotone_invariance(spark):
    rows, df = _scores(spark, seed=5)
    exact = {r.model_name: r.roc_auc for r in roc_auc(df, ["model_name"]).collect()}
    coarse = {r.model_name: r.roc_auc for r in roc_auc(df, ["model_name"], buckets=4).collect()}
    moved = df.withColumn("score", F.col("score") * 0.5 + 0.1)
    shifted = {r.model_name: r.roc_auc for r in roc_auc(moved, ["model_name"]).collect()}
    for m in exact:
        assert math.isclose(exact[m], coarse[m], rel_tol=1e-12)
        assert math.isclose(exact[m], shifted[m], rel_tol=1e-12)


def test_auc_null_when_a_class_is_absent(spark):
    df = spark.createDataFrame([("m", 0.2, 0), ("m", 0.4, 0)], "model_name string, score double, label int")
    assert roc_auc(df, ["model_name"]).first().roc_auc is None


def test_binned_auc_close_to_exact(spark):
    _, df = _scores(spark, seed=9)
    exact = {r.model_name: r.roc_auc for r in roc_auc(df, ["model_name"]).collect()}
    approx = {r.model_name: r.roc_auc for r in binned_roc_auc(df, ["model_name"], 1000).collect()}
    for m in exact:
        assert abs(exact[m] - approx[m]) <= 0.002


def test_threshold_counts_laws(spark):
    rows, df = _scores(spark)
    counts = threshold_counts(df, ["model_name"], [0.3, 0.5, 0.7]).orderBy("model_name", "threshold").collect()
    per_model = {}
    for r in counts:
        n = sum(1 for m, _, _ in rows if m == r.model_name)
        assert r.tp + r.fp + r.fn + r.tn == n
        tp = sum(1 for m, s, y in rows if m == r.model_name and s >= r.threshold and y == 1)
        assert r.tp == tp
        per_model.setdefault(r.model_name, []).append(r.tp + r.fp)
    for predicted in per_model.values():
        assert predicted == sorted(predicted, reverse=True)


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([("m", 0.1, 0), ("m", 0.2, 0)], "model_name string, score double, label int")
    rows = {r.row_label: r for r in classification_report(df, 0.5).collect()}
    assert rows["1"].precision == 0.0 and rows["1"].recall == 0.0 and rows["1"].support == 0
    assert rows["0"].recall == 1.0 and rows["weighted avg"].support == 2


def test_risk_label_boundaries(spark):
    df = spark.createDataFrame([(0.85, 0.7), (0.8499, 0.7), (0.7, 0.7), (0.69, 0.7), (0.96, 0.8), (0.95, 0.8)], "s double, t double")
    got = [r[0] for r in df.select(risk_label(F.col("s"), F.col("t"))).collect()]
    assert got == ["high", "medium", "medium", "low", "high", "medium"]
