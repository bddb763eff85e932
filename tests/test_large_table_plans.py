"""Percentiles, hot cards, sampled statistics and growing sources behave as large tables need."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import evaluate, models
from cardrisk.operators.features import SERVING_FEATURES
from cardrisk.operators.percentiles import exact_percentiles
from cardrisk.plans import features, training
from cardrisk.sources.ingest import MissingColumnsError
from cardrisk.sources.tables import transactions

QUANTILES = {"low": 0.0, "q1": 0.25, "mid": 0.5, "high": 0.99, "top": 1.0}


def test_percentiles_equal_those_of_sorted_values(spark):
    rng = np.random.default_rng(5)
    groups = {
        "wide": np.concatenate([rng.lognormal(3, 3, 400), [-7.5, 0.0, 1e12]]).tolist(),
        "ties": [2.5] * 50 + [2.75] * 3,
        "one": [0.1],
        None: [1.0, 2.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    found = {r.g: r for r in exact_percentiles(df, "v", QUANTILES, ["g"]).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert [found[g][n] for n in QUANTILES] == pytest.approx(np.quantile(values, list(QUANTILES.values())).tolist())


def test_percentiles_of_no_values_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(df, "v", QUANTILES).collect() == [(None,) * len(QUANTILES)]


@pytest.mark.parametrize("scale", [1.0, 0.002, 1e-6])
def test_binned_auc_holds_on_concentrated_scores(spark, scale):
    rng = np.random.default_rng(7)
    rows = [("m", float(s) * scale, int(rng.random() < s)) for s in np.round(rng.random(20_000) ** 2, 3)]
    scored = spark.createDataFrame(rows, "model_name string, score double, label int")
    exact = evaluate.roc_auc(scored, ["model_name"]).first().roc_auc
    assert abs(evaluate.binned_roc_auc(scored, ["model_name"]).first().roc_auc - exact) <= 0.002


@pytest.fixture(scope="module")
def fresh_dir(medium_dir, tmp_path_factory):
    """The tables at a new place, so that nothing stored from them in fewer files is reused."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ["transactions", "identity", "score_requests"]:
        shutil.copy(f"{medium_dir}/{name}.parquet", folder)
    return str(folder)


def test_forest_does_not_depend_on_storage(spark, medium_dir):
    frame = training.feature_table(spark, medium_dir)
    moved = frame.repartition(7, "isFraud", "TransactionID").sortWithinPartitions(F.desc("TransactionID"))
    a, b = (models.fit(models.FOREST, f, SERVING_FEATURES, num_trees=10) for f in (frame, moved))
    scores = [models.validation_scores(m, frame).orderBy("TransactionID").toPandas().fraud_score for m in (a, b)]
    assert np.abs(scores[0] - scores[1]).max() < 1e-9


def test_training_refuses_a_table_without_a_column(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/transactions.parquet").drop("card6").write.parquet(f"{tmp_path}/transactions.parquet")
    with pytest.raises(MissingColumnsError, match="transactions.card6"):
        training.train_fraud_model(spark, str(tmp_path))
