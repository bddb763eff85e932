"""Rings, combinations, frequent values and activity against plain versions on the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from cardrisk.operators import frequent
from cardrisk.plans import discovery
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(small_dir):
    tx, devices = (
        pd.read_parquet(f"{small_dir}/{name}.parquet").drop_duplicates("TransactionID") for name in ("transactions", "identity")
    )
    return tx.merge(devices, "left", "TransactionID"), devices


def _norm(column: pd.Series) -> pd.Series:
    text = column.str.strip(" ").str.lower()
    return text.where(text != "")


def test_rings_equal_a_plain_search(spark, small_dir, tables):
    tx = tables[0].assign(kind=_norm(tables[0].DeviceType), info=_norm(tables[0].DeviceInfo))
    users = tx.dropna(subset=["kind", "info"]).groupby(["kind", "info"]).card1.unique()
    linking = [set(cards) for cards in users if 2 <= len(cards) <= 10]
    rings: list[set[int]] = []
    for cards in linking:
        touched = [r for r in rings if r & cards]
        rings = [r for r in rings if not r & cards] + [cards.union(*touched)]
    expected = {}
    for ring in rings:
        own = tx[tx.card1.isin(ring)]
        expected[min(ring)] = (len(ring), sum(c <= ring for c in linking), len(own), own.isFraud.sum(), own.TransactionAmt.sum())
    got = {r[0]: tuple(r)[1:6] for r in discovery.find_fraud_rings(spark, small_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    for ring, row in got.items():
        assert row == pytest.approx(expected[ring])


def test_chains_of_links_end_in_one_group(spark, tmp_path):
    from cardrisk.operators.rings import connected_groups
    from cardrisk.sources.sinks import write_table_once

    links = [(i, i + 1) for i in range(100, 160)] + [(7, 9), (8, 9)]
    found = connected_groups(
        spark.createDataFrame(links, "a long, b long"), lambda df, name: write_table_once(spark, df, str(tmp_path / name))
    )
    assert {r.node: r.root for r in found.collect()} == {i: 100 for i in range(100, 161)} | {7: 7, 8: 7, 9: 7}


def test_combinations_equal_a_plain_search(spark, small_dir, tables):
    tx = tables[0]
    texts = {c: _norm(tx[c]).fillna("missing") for c in ("card4", "card6", "P_emaildomain", "R_emaildomain", "DeviceType")}
    bucket = pd.cut(tx.TransactionAmt, [0, 50, 100, 500, 1000, 1e9], right=False, labels=["lt_50", "50_100", "100_500", "500_1000", "ge_1000"])
    columns = {"ProductCD": tx.ProductCD.str.strip(" ").str.upper(), **texts, "amount_bucket": bucket.astype(str)}
    rows = list(zip(*[[f"{name}={v}" for v in values] for name, values in columns.items()], tx.isFraud))
    count, fraud = Counter(), Counter()
    for *values, label in rows:
        for n in range(4):
            for part in combinations(values, n):
                count[part] += 1
                fraud[part] += label
    rate = {c: fraud[c] / count[c] for c in count}
    expected = {
        c: (count[c], fraud[c]) for c in count
        if len(c) >= 2 and count[c] >= 20
        and all(fraud[c] * count[p] > fraud[p] * count[c] for n in range(len(c)) for p in combinations(c, n))
    }
    got = discovery.find_risky_combinations(spark, small_dir, min_tx=20).collect()
    assert {tuple(r.conditions): (r.tx_count, r.fraud_tx_count) for r in got} == expected and expected
    assert all(r.lift == pytest.approx(rate[tuple(r.conditions)] / rate[()]) for r in got)


def test_frequent_values_keep_their_error(spark, small_dir, tables):
    tx, devices = tables
    exact = {c: Counter(_norm(df[c]).dropna()) for df, c in ((tx, "P_emaildomain"), (tx, "R_emaildomain"), (devices, "DeviceInfo"))}
    exact |= {c: Counter(tx[c].dropna().astype(int).astype(str)) for c in ("card1", "addr1")}
    found = defaultdict(dict)
    for r in discovery.frequent_values(spark, small_dir, 0.01, 0.002).collect():
        found[r.column_name][r.value] = r.approx_count
    for column, counts in exact.items():
        n = len(devices if column == "DeviceInfo" else tx)
        assert {v for v, c in counts.items() if c >= 0.01 * n} <= found[column].keys()
        assert all(abs(c - counts[v]) <= 0.002 * n and counts[v] >= 0.008 * n for v, c in found[column].items())


def test_frequent_values_among_very_many_different_ones(spark):
    n = 400_000
    value = F.when(F.col("id") % 50 == 0, F.lit("often")).otherwise(F.col("id").cast("string"))
    found = frequent.frequent_values(spark.range(0, n, 1, 9), {"v": value}, 0.01, 0.002).collect()
    assert [r.value for r in found] == ["often"] and abs(found[0].approx_count - n / 50) <= 0.002 * n
    with pytest.raises(ValueError, match="error"):
        frequent.frequent_values(spark.range(3), {"v": value}, 0.01, 0.0000001)


def test_activity_lies_within_its_errors(spark, small_dir, tables):
    tx = tables[0]
    tx = tx.assign(day=tx.TransactionDT // 86400, device=_norm(tx.DeviceType).fillna("") + "|" + _norm(tx.DeviceInfo).fillna(""))
    rows = discovery.trailing_activity(spark, small_dir).collect()
    assert len(rows) == 2 * (tx.day.max() - tx.day.min() + 1)
    off = 0
    for r in rows[::5]:
        own = tx[(tx.day <= r.day) & (tx.day > r.day - r.window_days)]
        assert r.tx_count == len(own)
        devices = own.device[own.device != "|"].nunique()
        off += abs(r.approx_cards - own.card1.nunique()) > 0.05 * own.card1.nunique() or abs(r.approx_devices - devices) > 0.05 * devices
        for value, share in ((r.median_amount, 0.5), (r.p95_amount, 0.95)):
            if len(own):
                low, high = (own.TransactionAmt < value).sum() + 1, (own.TransactionAmt <= value).sum()
                assert high >= low and low - 0.02 * len(own) - 1 <= share * len(own) <= high + 0.02 * len(own) + 1
    assert off <= 0.05 * len(rows[::5])
