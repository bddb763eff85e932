"""Model training, comparison and feature experiments over the stored transactions.

The feature frame (split + features) is written once per input and parameters and
read back, so every model of a job trains from the same materialized table and
the lineage of the split and joins is cut before the iterative fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import backtest, evaluate, features, models, weighted_forest
from cardrisk.operators.features import COUNT_FEATURE, FAST_REPEAT_FEATURE, SERVING_FEATURES
from cardrisk.plans.features import STUDY_COLUMNS, split_transactions, train_card_statistics
from cardrisk.session import run_key, work_path
from cardrisk.sources.sinks import finished_attempt, input_signature, write_table_once
from cardrisk.sources.tables import read_model_scores, table_path, tasks_for, transactions

DEFAULT_SEED = 42
DECISION_THRESHOLD = 0.7
AMOUNT_FEATURE = "feat_amount_log1p"


def _signature(spark: SparkSession, data_dir: str) -> str:
    return input_signature(spark, [table_path(data_dir, "transactions")])


def feature_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The feature frame of the stored transactions, materialized once."""
    frame = features.feature_frame(
        split_transactions(spark, data_dir, 0.2, seed),
        train_card_statistics(spark, data_dir, seed),
        partitions=tasks_for(spark, data_dir, "transactions"),
    )
    base = work_path(spark, "feature_frame", _signature(spark, data_dir), seed)
    return write_table_once(spark, frame, base)


def _scored(model_name: str, scores: DataFrame) -> DataFrame:
    return scores.select(
        F.lit(model_name).alias("model_name"),
        F.col("fraud_score").alias("score"),
        F.col("isFraud").alias("label"),
    )


def train_logistic_regression(
    spark: SparkSession, data_dir: str, feature_list: list[str] | None = None
) -> DataFrame:
    """Class-balanced L2 logistic regression; scores of the validation rows."""
    frame = feature_table(spark, data_dir)
    feats = feature_list or SERVING_FEATURES
    model = models.fit(models.LOGREG, frame, feats)
    return models.validation_scores(model, frame)


def train_random_forest(
    spark: SparkSession, data_dir: str, feature_list: list[str] | None = None
) -> DataFrame:
    """Class-balanced random forest; scores of the validation rows."""
    frame = feature_table(spark, data_dir)
    feats = feature_list or SERVING_FEATURES
    model = models.fit(models.FOREST, frame, feats, seed=DEFAULT_SEED)
    return models.validation_scores(model, frame)


def logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the logistic regression, strongest first."""
    frame = feature_table(spark, data_dir)
    model = models.fit(models.LOGREG, frame, SERVING_FEATURES)
    return models.coefficient_table(spark, model, SERVING_FEATURES)


def _metrics_at(scored: DataFrame, threshold: float) -> DataFrame:
    return evaluate.binary_metrics(scored, threshold, digits=None)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers on the same split: metrics, review rate per threshold.

    Writes the model metrics, the threshold comparison and the review-rate pivot
    as tables and returns the threshold comparison.
    """
    frame = feature_table(spark, data_dir)
    lr = models.fit(models.LOGREG, frame, SERVING_FEATURES)
    rf = models.fit(models.FOREST, frame, SERVING_FEATURES, seed=DEFAULT_SEED)
    scored = _scored(models.LOGREG, models.validation_scores(lr, frame)).unionByName(
        _scored(models.FOREST, models.validation_scores(rf, frame))
    )
    base = work_path(spark, "model_comparison", _signature(spark, data_dir))
    scored = write_table_once(spark, scored, f"{base}/validation_scores")
    thresholds = [0.3, 0.5, 0.7]
    sweep = evaluate.threshold_sweep(scored, thresholds)
    auc = evaluate.roc_auc(scored, ["model_name"]).select("model_name", "roc_auc")
    comparison = sweep.join(auc, "model_name").select(
        "model_name", "threshold", "precision", "recall", "f1", "roc_auc", "manual_review_rate_pct"
    )
    write_table_once(spark, _metrics_at(scored, 0.5), f"{base}/model_metrics")
    write_table_once(spark, evaluate.review_rate_pivot(scored, thresholds), f"{base}/review_rates")
    return write_table_once(spark, comparison, f"{base}/threshold_comparison")


def model_comparison_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the tables compare_models writes: model_metrics, review_rates, threshold_comparison."""
    base = work_path(spark, "model_comparison", _signature(spark, data_dir))
    if not finished_attempt(spark, f"{base}/{table}"):
        compare_models(spark, data_dir)
    return spark.read.parquet(finished_attempt(spark, f"{base}/{table}"))


def _logreg_metrics(frame: DataFrame, variant: str, feats: list[str], threshold: float) -> DataFrame:
    model = models.fit(models.LOGREG, frame, feats)
    scored = _scored(variant, models.validation_scores(model, frame))
    return _metrics_at(scored, threshold).withColumn("feature_count", F.lit(len(feats)))


def count_feature_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with and without the train-only card count feature."""
    frame = feature_table(spark, data_dir)
    rows = _logreg_metrics(frame, "base", SERVING_FEATURES, 0.5).unionByName(
        _logreg_metrics(frame, "with_count", [*SERVING_FEATURES, COUNT_FEATURE], 0.5)
    )
    return rows.select(
        F.col("model_name").alias("variant"),
        F.col("feature_count").cast("int").alias("feature_count"),
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def behavioral_feature_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with the count feature, before and after the fast-repeat flag."""
    frame = feature_table(spark, data_dir)
    before = [*SERVING_FEATURES, COUNT_FEATURE]
    rows = _logreg_metrics(frame, "before", before, 0.5).unionByName(
        _logreg_metrics(frame, "after", [*before, FAST_REPEAT_FEATURE], 0.5)
    )
    long = rows.select(
        "model_name",
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                for m in evaluate.METRIC_NAMES
            ])
        ).alias("r"),
    ).select("model_name", "r.metric", "r.value")
    wide = long.groupBy("metric").pivot("model_name", ["before", "after"]).agg(F.first("value"))
    return wide.select(
        "metric",
        F.col("before").cast("double").alias("before"),
        F.col("after").cast("double").alias("after"),
        (F.col("after") - F.col("before")).cast("double").alias("delta"),
    )


# ---- served model ---------------------------------------------------------------------

FOREST_PARAMS = {"num_trees": 200, "max_depth": 8, "min_leaf": 20, "seed": DEFAULT_SEED}


def bundle_base(spark: SparkSession, data_dir: str) -> str:
    params = sorted(FOREST_PARAMS.items()) + [("threshold", DECISION_THRESHOLD)]
    return work_path(spark, "model_bundle", _signature(spark, data_dir), params)


def ensure_bundle(spark: SparkSession, data_dir: str) -> str:
    """Path of the served model bundle for these transactions, training it if absent."""
    base = bundle_base(spark, data_dir)
    found = models.find_bundle(spark, base)
    if found:
        return found
    frame = feature_table(spark, data_dir)
    model = models.fit(models.FOREST, frame, SERVING_FEATURES, **FOREST_PARAMS)
    stats = train_card_statistics(spark, data_dir, DEFAULT_SEED).select(
        "card1", "tx_count", "avg_amount", "std_amount", "max_amount"
    )
    version = "rf-" + run_key(base)[:10]
    bundle = models.Bundle(
        model=model,
        card_stats=stats,
        model_name=models.FOREST,
        model_version=version,
        threshold=DECISION_THRESHOLD,
    )
    return models.save_bundle(spark, bundle, base)


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the served random forest bundle and report its validation metrics."""
    path = ensure_bundle(spark, data_dir)
    bundle = models.load_bundle(spark, path)
    frame = feature_table(spark, data_dir)
    scored = _scored(bundle.model_name, models.validation_scores(bundle.model, frame))
    metrics = evaluate.binary_metrics(scored, bundle.threshold, digits=6)
    sizes = frame.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "validation").alias("validation"),
    ).first()
    return metrics.select(
        "model_name",
        F.lit(bundle.model_version).alias("model_version"),
        "threshold",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        F.lit(sizes["train"]).cast("long").alias("train_rows"),
        F.lit(sizes["validation"]).cast("long").alias("validation_rows"),
    )


def weighted_forest_nodes(spark: SparkSession, data_dir: str, weighting: str) -> DataFrame:
    """The stored forest with class weights counted per tree or over all training rows."""
    base = work_path(spark, "weighted_forest", _signature(spark, data_dir), weighting, sorted(FOREST_PARAMS.items()))
    if not finished_attempt(spark, base):
        train = features.train_rows(feature_table(spark, data_dir))
        edges = weighted_forest.amount_edges(train, AMOUNT_FEATURE)
        counts = weighted_forest.count_cells(
            train, weighted_forest.binned(train, SERVING_FEATURES, AMOUNT_FEATURE, edges), "isFraud"
        )
        settings = weighted_forest.ForestSettings(**FOREST_PARAMS)
        nodes = weighted_forest.grow_forest(spark, counts, weighting, settings)
        return write_table_once(spark, nodes.withColumn("edges", F.array(*[F.lit(e) for e in edges])), base)
    return spark.read.parquet(finished_attempt(spark, base))


def weighted_forest_scores(frame: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of a feature frame with the score that a stored forest gives them.

    Rows in the same bins have the same score, so each combination of bins is scored once.
    """
    edges = nodes.select("edges").first()["edges"]
    placed = frame.withColumn("cell", F.struct(*weighted_forest.binned(frame, SERVING_FEATURES, AMOUNT_FEATURE, edges)))
    columns = [F.col("cell")[f] for f in SERVING_FEATURES]
    score = weighted_forest.forest_score(nodes.drop("edges"), columns, FOREST_PARAMS["max_depth"])
    cells = placed.select("cell").distinct().withColumn("fraud_score", score)
    return placed.join(F.broadcast(cells), "cell").drop("cell")


def compare_forest_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of two forests that differ only in what their class weights are counted on."""
    validation = feature_table(spark, data_dir).where("split = 'validation'")
    scored = [
        _scored(kind, weighted_forest_scores(validation, weighted_forest_nodes(spark, data_dir, kind)))
        for kind in (weighted_forest.PER_TREE, weighted_forest.OVERALL)
    ]
    base = work_path(spark, "weighted_forest_scores", _signature(spark, data_dir), sorted(FOREST_PARAMS.items()))
    both = write_table_once(spark, scored[0].unionByName(scored[1]), base)
    review = both.groupBy("model_name").agg(
        (100 * F.count_if(F.col("score") >= DECISION_THRESHOLD) / F.count("*")).alias("manual_review_rate_pct")
    )
    return _metrics_at(both, DECISION_THRESHOLD).join(review, "model_name").select(
        F.col("model_name").alias("weighting"), "precision", "recall", "f1", "roc_auc", "manual_review_rate_pct"
    )


def model_release_check(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Which decisions change, and what fraud lies behind them, if the served model replaces an earlier one.

    Both are compared on the served model's validation rows, which it didn't train on.
    """
    bundle = models.load_bundle(spark, ensure_bundle(spark, data_dir))
    new = models.validation_scores(bundle.model, feature_table(spark, data_dir)).withColumnRenamed("fraud_score", "score")
    tx = transactions(spark, data_dir, ["isFraud", "TransactionAmt"])
    old = evaluate.labelled_scores(read_model_scores(spark, data_dir), tx, tasks_for(spark, data_dir, "model_scores"))
    amounts = tx.select("TransactionID", F.col("TransactionAmt").alias("amount"))
    return evaluate.release_check(old, new.join(amounts, "TransactionID"), threshold)


def time_backtest(spark: SparkSession, data_dir: str, periods: int = 6) -> DataFrame:
    """How the served model would have done in use: each period scored by a model of its past.

    The scores of a period are written once per input, so a run that was stopped goes on
    with the period it was at.
    """
    tx = backtest.with_period(transactions(spark, data_dir, [*STUDY_COLUMNS, "TransactionDT"]), periods)
    sizes = backtest.period_sizes(tx)
    base = work_path(spark, "time_backtest", _signature(spark, data_dir), periods, sorted(FOREST_PARAMS.items()))
    scored = []
    for period in [s["period"] for s in backtest.periods_to_test(sizes)]:
        place = f"{base}/{period}"
        if not finished_attempt(spark, place):
            write_table_once(spark, backtest.score_period(tx, period, **FOREST_PARAMS), place)
        scored.append(spark.read.parquet(finished_attempt(spark, place)))
    return backtest.period_metrics(spark, sizes, scored, DECISION_THRESHOLD)
