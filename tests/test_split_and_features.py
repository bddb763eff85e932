"""Split laws, train-only statistics and the feature frame against independent computations."""

from __future__ import annotations

import math

import duckdb

from cardrisk.operators.features import (
    ALL_FEATURES,
    card_txn_count,
    class_weights,
    feature_frame,
    stratified_split,
    train_rows,
    train_card_baseline,
)
from cardrisk.operators.patterns import card_amount_stats
from cardrisk.sources.tables import read_transactions, unique_transactions


def _split(spark, data_dir, seed=42):
    return stratified_split(unique_transactions(read_transactions(spark, data_dir)), 0.2, seed)


def test_split_laws(spark, small_dir):
    s = _split(spark, small_dir).select("TransactionID", "isFraud", "split").toPandas()
    assert s.TransactionID.is_unique
    n = len(s)
    for label, part in s.groupby("isFraud"):
        val = (part.split == "validation").sum()
        assert abs(val - 0.2 * len(part)) <= 1, label
    assert abs((s.split == "validation").sum() - math.ceil(0.2 * n)) <= 1


def test_split_is_independent_of_layout(spark, small_dir):
    base = _split(spark, small_dir).select("TransactionID", "split")
    shuffled = unique_transactions(read_transactions(spark, small_dir).repartition(7).orderBy("card1"))
    other = stratified_split(shuffled, 0.2, 42).select("TransactionID", "split")
    assert sorted(base.collect()) == sorted(other.collect())
    changed = _split(spark, small_dir, seed=7).select("TransactionID", "split")
    assert sorted(base.collect()) != sorted(changed.collect())


def test_train_only_statistics_match_sql(spark, small_dir):
    split = _split(spark, small_dir)
    pdf = split.select("TransactionID", "card1", "TransactionAmt", "split").toPandas()
    con = duckdb.connect()
    con.register("s", pdf)
    expected = con.execute(
        """SELECT card1, COUNT(*) AS n, AVG(TransactionAmt) AS a,
                  COALESCE(STDDEV_SAMP(TransactionAmt), 0) AS sd
           FROM s WHERE split = 'train' GROUP BY 1"""
    ).fetchall()
    got = {r.card1: r for r in train_card_baseline(split).collect()}
    assert len(got) == len(expected)
    for card, n, a, sd in expected:
        r = got[card]
        assert r.tx_count == n
        assert math.isclose(r.avg_amount, a, rel_tol=1e-9)
        assert math.isclose(r.std_amount, sd, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.threshold_amount, a + 3 * sd, rel_tol=1e-9)
    counts = {r.card1: r.card1_txn_count for r in card_txn_count(split).collect()}
    assert counts == {card: n for card, n, _, _ in expected}


def test_class_weights_law(spark, small_dir):
    rows = class_weights(_split(spark, small_dir)).collect()
    n = sum(r.row_count for r in rows)
    assert math.isclose(sum(r.weight * r.row_count for r in rows), n, rel_tol=1e-12)


def test_feature_frame_against_pandas(spark, small_dir):
    split = _split(spark, small_dir)
    frame = feature_frame(split, card_amount_stats(train_rows(split))).toPandas().set_index("TransactionID")
    assert list(frame.columns) == ["split", "isFraud", *ALL_FEATURES]
    assert frame.index.is_unique
    tx = split.toPandas()
    train = tx[tx.split == "train"]
    stats = train.groupby("card1").TransactionAmt.agg(["mean", "std", "count"]).fillna({"std": 0.0})
    tx = tx.join(stats, on="card1")
    tx = tx.sort_values(["split", "card1", "TransactionDT", "TransactionID"])
    prev = tx.groupby(["split", "card1"]).TransactionDT.shift(1)
    for r, p in zip(tx.itertuples(), prev):
        f = frame.loc[r.TransactionID]
        limit = r._asdict()["mean"] + 3 * r._asdict()["std"]
        if not math.isnan(limit) and abs(r.TransactionAmt - limit) > 1e-9:
            assert f.feat_amount_gt_card1_avg_plus_3std == float(r.TransactionAmt > limit)
        n = r._asdict()["count"]
        assert math.isclose(f.feat_card1_txn_count_log1p, math.log1p(0 if math.isnan(n) else n))
        fast = 0.0 if math.isnan(p) else float(r.TransactionDT - p < 60)
        assert f.feat_card1_prev_txn_under_60s_flag == fast
    unseen = frame[~frame.index.isin(tx.dropna(subset=["mean"]).TransactionID)]
    assert (unseen.feat_amount_gt_card1_avg_plus_3std == 0).all()


def test_rule_catalog_evidence_matches_hits(spark, small_dir):
    from cardrisk.plans.features import rule_catalog, rule_hits

    hits = {r.rule_name: r for r in rule_hits(spark, small_dir).collect()}
    rows = rule_catalog(spark, small_dir).collect()
    assert {r.rule_name for r in rows} == set(hits)
    for r in rows:
        rate = hits[r.rule_name].hit_fraud_rate_pct
        assert r.hit_count == hits[r.rule_name].hit_count
        assert r.evidence == ("no flagged transactions" if rate is None else f"fraud_rate_pct = {rate:,.2f}%")


def test_split_quotas_on_tiny_and_extreme_classes(spark):
    def split(rows):
        df = spark.createDataFrame(rows, "TransactionID long, isFraud int")
        return stratified_split(df, 0.2, 42).toPandas()

    one_fraud = split([(i, 1 if i == 7 else 0) for i in range(23)])
    assert (one_fraud[one_fraud.isFraud == 1].split == "train").all()  # round(0.2) = 0
    assert (one_fraud[one_fraud.isFraud == 0].split == "validation").sum() == 4  # round(4.4)
    no_fraud = split([(i, 0) for i in range(10)])
    assert (no_fraud.split == "validation").sum() == 2
    all_fraud = split([(i, 1) for i in range(3)])
    assert (all_fraud.split == "validation").sum() == 1  # round(0.6)
    assert len(split([(1, 0)])) == 1
