"""Classifier training, scoring and the saved model bundle (Spark MLlib).

Both classifiers train on the feature frame's train rows with balanced class
weights n / (2 * n_class), attached by a join to the per-class weight table (one
row per class, a bounded broadcast). The logistic regression's L2 strength is
expressed as inverse regularization C: MLlib minimizes the weight-normalized
loss + regParam/2 * |w|^2, so C corresponds to regParam = 1 / (C * total weight),
and with balanced weights the total weight is the train row count.

Beyond `MOST_ROWS` training rows, equal rows are counted and stand in the fit once, with
their weights added up. For the logistic regression that is the same sum. The forest first
puts features of many values into bins, as it would anyway, and
draws its bootstrap in pieces of equal rows, each with the weight of all rows in it. Either
way every row counts in full, and what a fit holds in memory doesn't grow with the table.

A bundle is a folder with the fitted pipeline, the train-only card statistics
and one metadata row (model name and version, feature order, threshold, domain
lists); it is written once per training input and parameters.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.operators.features import (
    DEFAULT_P_DOMAINS,
    DEFAULT_R_DOMAINS,
    SERVING_FEATURES,
    class_weights,
    train_rows,
)
from cardrisk.sources.sinks import exists, list_children

LOGREG = "logistic_regression"
FOREST = "random_forest"
MOST_ROWS = 500_000
PARTITIONS = 8
BINS = 64
# Pieces that a group of equal rows makes at least, if it has as many rows.
LEAST_PIECES = 40


def weighted_train(frame: DataFrame) -> DataFrame:
    weights = class_weights(frame).select("isFraud", "weight")
    return train_rows(frame).join(F.broadcast(weights), "isFraud")


def logreg_estimator(features: list[str], n_train: int, c: float = 1.0, max_iter: int = 1000):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                maxIter=max_iter,
                regParam=1.0 / (c * max(n_train, 1)),
                elasticNetParam=0.0,
                standardization=False,
                family="binomial",
            ),
        ]
    )


def forest_estimator(
    features: list[str],
    num_trees: int = 200,
    max_depth: int = 8,
    min_leaf: int = 20,
    seed: int = 42,
):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            RandomForestClassifier(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                numTrees=num_trees,
                maxDepth=max_depth,
                minInstancesPerNode=min_leaf,
                featureSubsetStrategy="sqrt",
                maxBins=BINS,
                maxMemoryInMB=1024,
                cacheNodeIds=True,
                seed=seed,
            ),
        ]
    )


def bins_of_many_valued(train: DataFrame, features: list[str]) -> Bucketizer | None:
    """Puts each feature that has more values than the forest has bins into bins.

    Half of the edges divide the rows of either class equally, as the classes weigh the same.
    """
    values = train.agg(*[F.approx_count_distinct(f).alias(f) for f in features]).first()
    many = [f for f in features if values[f] > BINS]
    if not many:
        return None
    shares = [2 * i / BINS for i in range(1, BINS // 2)]
    by_class = train.groupBy("label").agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in many]).collect()
    return Bucketizer(
        inputCols=many,
        outputCols=[f"{f}_bin" for f in many],
        splitsArray=[[-float("inf"), *sorted({e for c in by_class for e in c[f]}), float("inf")] for f in many],
        handleInvalid="keep",
    )


def group_equal_rows(train: DataFrame, features: list[str], rows_per_piece: int | None = None) -> DataFrame:
    """Equal training rows once, or in pieces of so many rows, with the weight of all rows together."""
    groups = train.groupBy(*features, "label", "weight").agg(F.count("*").alias("n"))
    if rows_per_piece is None:
        return groups.withColumn("weight", F.col("weight") * F.col("n")).drop("n")
    pieces = F.greatest(F.ceil(F.col("n") / rows_per_piece), F.least(F.col("n"), F.lit(LEAST_PIECES))).cast("int")
    dealt = groups.withColumn("pieces", pieces).withColumn("piece", F.explode(F.sequence(F.lit(1), "pieces")))
    return dealt.withColumn("weight", F.col("weight") * F.col("n") / F.col("pieces")).drop("n", "pieces")


def fit(kind: str, frame: DataFrame, features: list[str], **params) -> PipelineModel:
    """Fit a classifier on the train rows of a feature frame (cached while fitting).

    The forest samples rows by partition and place. Both are made to depend on the rows
    alone, so that the same rows give the same model however they are stored.
    """
    rows = weighted_train(frame)
    n_train = rows.count()
    train = rows.select("TransactionID", *features, F.col("isFraud").cast("double").alias("label"), "weight")
    inputs, order, bins = features, ["TransactionID"], None
    if n_train > MOST_ROWS and kind == LOGREG:
        train, order = group_equal_rows(train, features), [*features, "label"]
    elif n_train > MOST_ROWS:
        bins = bins_of_many_valued(train, features)
        if bins:
            train = bins.transform(train)
            inputs = [f"{f}_bin" if f in bins.getInputCols() else f for f in features]
        train, order = group_equal_rows(train, inputs, -(-n_train // MOST_ROWS)), [*inputs, "label", "piece"]
    if n_train <= MOST_ROWS or kind != LOGREG:  # grouping has dealt the regression's rows by their values
        train = train.repartition(PARTITIONS, *order)
    train = train.sortWithinPartitions(*order).select(*inputs, "label", "weight")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kind == LOGREG:
            est = logreg_estimator(inputs, n_train, **params)
        else:
            est = forest_estimator(inputs, **params)
        fitted = est.fit(train)
    finally:
        train.unpersist()
    return PipelineModel([bins, *fitted.stages]) if bins else fitted


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add fraud_score = predicted probability of class 1."""
    out = model.transform(df)
    binned = [c for stage in model.stages if isinstance(stage, Bucketizer) for c in stage.getOutputCols()]
    return out.withColumn("fraud_score", vector_to_array("probability")[1]).drop(
        *binned, "features", "rawPrediction", "probability", "prediction"
    )


def validation_scores(model: PipelineModel, frame: DataFrame) -> DataFrame:
    val = frame.filter(F.col("split") == "validation")
    return score(model, val).select("TransactionID", "isFraud", "fraud_score")


def coefficient_table(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    df = df.withColumn("abs_coefficient", F.abs("coefficient"))
    order = Window.orderBy(F.col("abs_coefficient").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(order).alias("rank"), "feature", "coefficient", "abs_coefficient")


# ---- bundle -------------------------------------------------------------------------

@dataclass
class Bundle:
    model: PipelineModel
    card_stats: DataFrame
    model_name: str
    model_version: str
    threshold: float
    features: list[str] = field(default_factory=lambda: list(SERVING_FEATURES))
    p_domains: list[str] = field(default_factory=lambda: list(DEFAULT_P_DOMAINS))
    r_domains: list[str] = field(default_factory=lambda: list(DEFAULT_R_DOMAINS))


def save_bundle(spark: SparkSession, bundle: Bundle, base: str) -> str:
    """Write the bundle into a fresh attempt folder; the metadata is written last."""
    path = f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    bundle.model.write().save(f"{path}/model")
    bundle.card_stats.write.mode("errorifexists").parquet(f"{path}/card_stats")
    meta = {
        "model_name": bundle.model_name,
        "model_version": bundle.model_version,
        "threshold": bundle.threshold,
        "features": bundle.features,
        "p_domains": bundle.p_domains,
        "r_domains": bundle.r_domains,
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{path}/metadata")
    return path


def find_bundle(spark: SparkSession, base: str) -> str | None:
    """A finished bundle under `base` (its metadata was written), or None."""
    for child in list_children(spark, base):
        if child.rsplit("/", 1)[-1].startswith("attempt-") and exists(
            spark, f"{child}/metadata/_SUCCESS"
        ):
            return child
    return None


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle; fails naming the path when it is missing or unfinished."""
    if not exists(spark, f"{path}/metadata/_SUCCESS"):
        raise FileNotFoundError(f"no finished model bundle at {path}")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return Bundle(
        model=PipelineModel.load(f"{path}/model"),
        card_stats=spark.read.parquet(f"{path}/card_stats"),
        model_name=meta["model_name"],
        model_version=meta["model_version"],
        threshold=float(meta["threshold"]),
        features=list(meta["features"]),
        p_domains=list(meta["p_domains"]),
        r_domains=list(meta["r_domains"]),
    )
