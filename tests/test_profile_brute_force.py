"""Profile jobs without reference SQL, against pandas/numpy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardrisk.operators import profile
from cardrisk.plans import reports


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request, spark):
    data_dir = request.getfixturevalue(request.param)
    raw = spark.read.parquet(f"{data_dir}/transactions.parquet")
    return data_dir, raw.toPandas()


def test_column_profile(spark, data):
    data_dir, raw = data
    got = {r.column_name: r for r in reports.column_profile(spark, data_dir).collect()}
    assert list(got) == list(raw.columns)
    for c in raw.columns:
        missing = int(raw[c].isna().sum())
        assert got[c].missing_count == missing
        assert math.isclose(got[c].missing_pct, 100 * missing / len(raw), rel_tol=1e-12)
        assert got[c].distinct_count == raw[c].nunique(dropna=False)
    assert got["TransactionAmt"].data_type == "double" and got["isFraud"].data_type == "int"


def test_column_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a long, `b.c` string")
    rows = [tuple(r) for r in profile.column_profile(empty).collect()]
    assert rows == [("a", "bigint", 0, None, 0), ("b.c", "string", 0, None, 0)]


def test_missing_ranking(spark, data):
    data_dir, raw = data
    pct = sorted(((-100 * raw[c].isna().sum() / len(raw), c) for c in raw.columns))
    got = [(r.rank, r.column_name) for r in reports.missing_ranking(spark, data_dir).collect()]
    assert got == [(i + 1, c) for i, (_, c) in enumerate(pct[:20])]


def test_amount_histogram(spark, data):
    data_dir, raw = data
    amounts = raw.drop_duplicates("TransactionID").TransactionAmt.to_numpy()
    lo, hi = amounts.min(), amounts.max()
    rows = reports.amount_histogram(spark, data_dir).orderBy("bin_index").collect()
    assert [r.bin_index for r in rows] == list(range(50))
    assert sum(r.row_count for r in rows) == len(amounts)
    width = (hi - lo) / 50
    edges = lo + width * np.arange(51)
    for r in rows:
        inside = (amounts >= edges[r.bin_index]) & ((amounts < edges[r.bin_index + 1]) | (r.bin_index == 49))
        near = np.isclose(amounts, edges[r.bin_index], rtol=1e-9) | np.isclose(amounts, edges[r.bin_index + 1], rtol=1e-9)
        assert abs(r.row_count - inside.sum()) <= near.sum()
        assert math.isclose(r.bin_start, edges[r.bin_index], rel_tol=1e-12, abs_tol=1e-9)


def test_time_decile_summary(spark, data):
    data_dir, raw = data
    tx = raw.drop_duplicates("TransactionID")
    dt = tx.TransactionDT.to_numpy().astype(float)
    edges = np.unique(np.quantile(dt, np.linspace(0, 1, 11)))
    idx = np.clip(np.searchsorted(edges, dt, side="left") - 1, 0, len(edges) - 2)
    rows = {r.bin_index: r for r in reports.time_decile_summary(spark, data_dir).collect()}
    assert len(rows) == len(edges) - 1
    for b, r in rows.items():
        sel = tx[idx == b]
        assert r.tx_count == len(sel)
        assert math.isclose(r.bin_low, edges[b]) and math.isclose(r.bin_high, edges[b + 1])
        f = int(sel.isFraud.sum())
        assert r.fraud_rate_pct == math.floor((20000 * f + len(sel)) / (2 * len(sel))) / 100
