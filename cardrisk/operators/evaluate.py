"""Evaluation of fraud scores against labels: confusion counts, metrics, ROC AUC.

Scored rows have columns (group keys..., score, label) with label 0/1. Counts for
any number of thresholds come from one grouped aggregate (one conditional count
per threshold and cell) unpivoted afterwards, so a sweep costs one pass.

The exact ROC AUC is tie-aware (a tied fraud/non-fraud pair counts one half). It
needs, for every distinct score, the number of negatives scored lower. That prefix
sum runs in two levels so no task ever holds a whole model's scores: scores are
first grouped per value, values are placed in fixed-width buckets, a running sum
runs over the bucket totals (at most 2^20 rows per model for scores in [0, 1]) and
a second running sum runs within each (model, bucket).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import pct_half_up, round_half_up, safe_ratio

MODELS = ["logistic_regression", "random_forest"]
AUC_BUCKETS = 2**20


def labelled_scores(model_scores: DataFrame, tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """Validation scores once per (TransactionID, model_name) with the transaction label.

    Null scores and scores without a transaction are left out. The score table is
    hash-partitioned on TransactionID once; its de-duplication and the join to the
    (TransactionID-partitioned) labels then need no further shuffle. With `partitions`, so
    many tasks share them.
    """
    ms = (
        model_scores.filter(F.col("fraud_score").isNotNull())
        .select("TransactionID", "model_name", "fraud_score")
        .repartition(*([partitions] if partitions else []), "TransactionID")
        .dropDuplicates(["TransactionID", "model_name"])
    )
    labels = tx.select("TransactionID", F.col("isFraud").alias("label"))
    return ms.join(labels, "TransactionID").select(
        "model_name", "TransactionID", F.col("fraud_score").alias("score"), "label"
    )


def threshold_counts(
    scored: DataFrame, group_cols: list[str], thresholds: list[float]
) -> DataFrame:
    """tp, fp, fn, tn per group and threshold (predicted = score >= threshold)."""
    label = F.col("label")
    aggs = [
        F.count(F.lit(1)).alias("__n"),
        F.count_if(label == 1).alias("__pos"),
    ]
    for i, t in enumerate(thresholds):
        pred = F.col("score") >= F.lit(float(t))
        aggs += [
            F.count_if(pred & (label == 1)).alias(f"__tp{i}"),
            F.count_if(pred & (label != 1)).alias(f"__fp{i}"),
        ]
    wide = scored.groupBy(*group_cols).agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"__tp{i}").alias("tp"),
                    F.col(f"__fp{i}").alias("fp"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return wide.select(*group_cols, "__n", "__pos", cells.alias("c")).select(
        *group_cols,
        "c.threshold",
        F.col("c.tp").cast("long").alias("tp"),
        F.col("c.fp").cast("long").alias("fp"),
        (F.col("__pos") - F.col("c.tp")).cast("long").alias("fn"),
        (F.col("__n") - F.col("__pos") - F.col("c.fp")).cast("long").alias("tn"),
    )


def precision_recall_f1() -> dict[str, Column]:
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return {"precision": p, "recall": r, "f1": safe_ratio(2 * p * r, p + r)}


def _with_metrics(counts: DataFrame) -> DataFrame:
    return counts.withColumns(precision_recall_f1())


def roc_auc(scored: DataFrame, group_cols: list[str], buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact tie-aware ROC AUC per group: positives, negatives, roc_auc (null if a class is absent)."""
    label = F.col("label")
    by_score = scored.groupBy(*group_cols, "score").agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label != 1).alias("neg")
    ).withColumn("__b", F.floor(F.col("score") * F.lit(buckets)).cast("long"))
    per_bucket = by_score.groupBy(*group_cols, "__b").agg(F.sum("neg").alias("__bneg"))
    before = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bucket = per_bucket.select(
        *group_cols, "__b", F.coalesce(F.sum("__bneg").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy(*group_cols, "__b").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower = by_score.join(per_bucket, [*group_cols, "__b"]).withColumn(
        "__below", F.col("__offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    )
    wins = F.col("pos").cast("double") * (F.col("__below") + F.col("neg") * 0.5)
    return _auc_from_sums(lower.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("__u")
    ))


def review_capacity(scored: DataFrame, capacities: list[float], buckets: int = AUC_BUCKETS) -> DataFrame:
    """Per model and share of rows that can be reviewed: the score to review from, and what it catches.

    `scored` also has `amount`. Equal scores are reviewed together or not at all. The rows with
    a score or a higher one are counted in two levels, as for the ROC AUC.
    """
    fraud = F.col("label") == 1
    by_score = scored.groupBy("model_name", "score").agg(
        F.count("*").alias("n"), F.count_if(fraud).alias("fraud"), F.sum(F.when(fraud, F.col("amount"))).alias("money")
    ).withColumn("bucket", F.floor(F.col("score") * buckets).cast("long"))
    higher = Window.partitionBy("model_name").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = by_score.groupBy("model_name", "bucket").agg(F.sum("n").alias("own")).select(
        "model_name", "bucket",
        F.coalesce(F.sum("own").over(higher), F.lit(0)).alias("above"),
        F.sum("own").over(Window.partitionBy("model_name")).alias("all"),
    )
    within = Window.partitionBy("model_name", "bucket").orderBy(F.desc("score"))
    reached = by_score.join(per_bucket, ["model_name", "bucket"]).withColumn("reached", F.col("above") + F.sum("n").over(within))
    shares = [(c, Fraction(str(c))) for c in capacities]
    fits = [F.col("reached") * s.denominator <= F.col("all") * s.numerator for _, s in shares]

    def caught(ok: Column, capacity: float) -> Column:
        return F.struct(
            F.lit(float(capacity)).alias("capacity"),
            F.min(F.when(ok, F.col("score"))).alias("cut_score"),
            F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).alias("reviewed_count"),
            F.coalesce(F.sum(F.when(ok, F.col("fraud"))), F.lit(0)).alias("fraud_caught_count"),
            F.coalesce(F.sum(F.when(ok, F.col("money"))), F.lit(0.0)).alias("fraud_caught_amount"),
        )

    rows = reached.groupBy("model_name").agg(
        F.sum("fraud").alias("fraud"), F.array(*[caught(ok, c) for ok, (c, _) in zip(fits, shares)]).alias("plans")
    ).select("model_name", "fraud", F.explode("plans").alias("p"))
    return rows.select(
        "model_name", "p.capacity", "p.cut_score", "p.reviewed_count", "p.fraud_caught_count",
        pct_half_up("p.fraud_caught_count", "fraud").alias("fraud_caught_pct"),
        "p.fraud_caught_amount",
    )


def release_check(old: DataFrame, new: DataFrame, threshold: float) -> DataFrame:
    """Transactions, fraud and money behind each change of label from an earlier model to a new one.

    `old` has (model_name, TransactionID, score), `new` (TransactionID, score, isFraud, amount).
    Every earlier model that scored some of the same transactions gets all nine pairs of labels.
    """
    t = F.lit(float(threshold))
    both = old.select("model_name", "TransactionID", risk_label(F.col("score"), t).alias("old_label")).join(
        new.select("TransactionID", risk_label(F.col("score"), t).alias("new_label"), "isFraud", "amount"), "TransactionID"
    )
    found = both.groupBy("model_name", "old_label", "new_label").agg(
        F.count("*").alias("tx_count"), F.count_if(F.col("isFraud") == 1).alias("fraud_tx_count"),
        F.sum("amount").alias("total_amount"),
    )
    labels = F.array(*[F.lit(x) for x in ("low", "medium", "high")])
    pairs = found.select("model_name").distinct().select("model_name", F.explode(labels).alias("old_label"))
    pairs = pairs.select("model_name", "old_label", F.explode(labels).alias("new_label"))
    filled = pairs.join(found, ["model_name", "old_label", "new_label"], "left")
    return filled.na.fill(0, ["tx_count", "fraud_tx_count"]).na.fill(0.0, ["total_amount"])


def _auc_from_sums(df: DataFrame) -> DataFrame:
    p, n = F.col("positives"), F.col("negatives")
    auc = F.when((p > 0) & (n > 0), F.col("__u") / (p.cast("double") * n.cast("double")))
    return df.withColumn("roc_auc", auc).drop("__u")


def binned_roc_auc(scored: DataFrame, group_cols: list[str], bins: int = 1000) -> DataFrame:
    """ROC AUC from a fixed number of score bins per class.

    Each class is cut into `bins` equally full bins, wherever its scores lie, and each bin
    stands for the score in its middle. The error is within about one bin's share of a
    class. Cost: one aggregate of bounded sketches per group.
    """
    middles = [(i + 0.5) / bins for i in range(bins)]

    def of_class(fraud: bool) -> Column:
        own = F.col("label") == 1 if fraud else F.col("label") != 1
        return F.percentile_approx(F.when(own, F.col("score")), middles, 10 * bins)

    sketches = scored.groupBy(*group_cols).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") != 1).alias("negatives"),
        of_class(True).alias("__pos"),
        of_class(False).alias("__neg"),
    )

    def below(score: Column) -> Column:
        less = F.size(F.filter("__neg", lambda n: n < score))
        return less + F.size(F.filter("__neg", lambda n: n == score)) * 0.5

    wins = F.aggregate("__pos", F.lit(0.0), lambda total, score: total + below(score))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), wins / float(bins * bins))
    return sketches.select(*group_cols, "positives", "negatives", auc.alias("roc_auc"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    counts = threshold_counts(scored, ["model_name"], [threshold])
    cells = F.explode(
        F.array(
            F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
            F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
            F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
            F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
        )
    )
    return counts.select("model_name", cells.alias("c")).select(
        "model_name", "c.actual", "c.predicted", F.col("c.n").alias("row_count")
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float] = (0.3, 0.5, 0.7)) -> DataFrame:
    counts = _with_metrics(threshold_counts(scored, ["model_name"], list(thresholds)))
    predicted = F.col("tp") + F.col("fp")
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        "model_name",
        "threshold",
        "precision",
        "recall",
        "f1",
        predicted.alias("predicted_fraud_count"),
        pct_half_up(predicted, n).alias("manual_review_rate_pct"),
        "tp",
        "fp",
        "fn",
        "tn",
    )


def binary_metrics(
    scored: DataFrame, threshold: float = 0.7, digits: int | None = 6
) -> DataFrame:
    """precision, recall, f1 at the threshold and the exact ROC AUC per model."""
    counts = _with_metrics(threshold_counts(scored, ["model_name"], [threshold]))
    auc = roc_auc(scored, ["model_name"]).select("model_name", "roc_auc")
    out = counts.join(auc, "model_name", "left")
    metric = (lambda c: round_half_up(c, digits)) if digits is not None else (lambda c: F.col(c))
    return out.select(
        "model_name",
        "threshold",
        *[metric(c).alias(c) for c in ["precision", "recall", "f1", "roc_auc"]],
    )


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision/recall/f1/support plus macro and weighted averages, per model."""
    c = threshold_counts(scored, ["model_name"], [threshold])
    tp, fp, fn, tn = (F.col(x) for x in ["tp", "fp", "fn", "tn"])

    def prf(correct, predicted, actual):
        p = safe_ratio(correct, predicted)
        r = safe_ratio(correct, actual)
        return p, r, safe_ratio(2 * p * r, p + r)

    p0, r0, f0 = prf(tn, tn + fn, tn + fp)
    p1, r1, f1 = prf(tp, tp + fp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, total)

    rows = F.array(
        F.struct(F.lit("0").alias("row_label"), p0.alias("precision"), r0.alias("recall"),
                 f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_label"), p1.alias("precision"), r1.alias("recall"),
                 f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro avg").alias("row_label"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"),
                 total.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"), weighted(p0, p1).alias("precision"),
                 weighted(r0, r1).alias("recall"), weighted(f0, f1).alias("f1"),
                 total.alias("support")),
    )
    return c.select("model_name", F.explode(rows).alias("r")).select(
        "model_name", "r.row_label", "r.precision", "r.recall", "r.f1",
        F.col("r.support").cast("long").alias("support"),
    )


def pivot_models(long: DataFrame, row_key: str, models: list[str] = MODELS) -> DataFrame:
    """(row_key, model_name, value) rows to one row per key with one column per model."""
    wide = long.groupBy(row_key).pivot("model_name", models).agg(F.first("value"))
    for m in models:
        if m not in wide.columns:
            wide = wide.withColumn(m, F.lit(None).cast("double"))
    return wide.select(
        row_key,
        *[F.col(m).cast("double").alias(m) for m in models],
        (F.col(models[1]) - F.col(models[0])).cast("double").alias("delta_rf_minus_logreg"),
    )


METRIC_NAMES = ["precision", "recall", "f1", "roc_auc"]


def model_metric_delta(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    m = binary_metrics(scored, threshold, digits=None)
    long = m.select(
        "model_name",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in METRIC_NAMES])
        ).alias("r"),
    ).select("model_name", "r.metric", "r.value")
    return pivot_models(long, "metric")


def review_rate_pivot(scored: DataFrame, thresholds: list[float] = (0.3, 0.5, 0.7)) -> DataFrame:
    counts = threshold_counts(scored, ["model_name"], list(thresholds))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    long = counts.select(
        "model_name", "threshold", pct_half_up(F.col("tp") + F.col("fp"), n).alias("value")
    )
    return pivot_models(long, "threshold")


def risk_label(score: Column, threshold: Column) -> Column:
    """'high' at or above max(t + 0.15, 0.85), 'medium' at or above t, else 'low'."""
    high = F.greatest(threshold + F.lit(0.15), F.lit(0.85))
    return F.when(score >= high, "high").when(score >= threshold, "medium").otherwise("low")


def risk_decision(model_scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    ms = model_scores.filter(F.col("fraud_score").isNotNull()).dropDuplicates(
        ["TransactionID", "model_name"]
    )
    t = F.lit(float(threshold))
    return ms.select(
        "TransactionID",
        "model_name",
        "fraud_score",
        t.alias("threshold_used"),
        risk_label(F.col("fraud_score"), t).alias("risk_label"),
        (F.col("fraud_score") >= t).alias("needs_manual_review"),
    )
