"""The blocked previous-row lookup equals a plain per-key lag, whatever the block size."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from cardrisk.operators.sequence import with_previous


def _expected(rows):
    df = pd.DataFrame(rows, columns=["TransactionID", "card1", "TransactionDT", "addr1"])
    df = df.sort_values(["card1", "TransactionDT", "TransactionID"])
    df["prev_dt"] = df.groupby("card1")["TransactionDT"].shift(1)
    df["prev_addr"] = df.groupby("card1")["addr1"].shift(1)
    df["has_prev"] = df.groupby("card1").cumcount() > 0
    out = {}
    for r in df.itertuples():
        prev_dt = None if pd.isna(r.prev_dt) else int(r.prev_dt)
        prev_addr = None if pd.isna(r.prev_addr) else int(r.prev_addr)
        out[r.TransactionID] = (bool(r.has_prev), prev_dt if r.has_prev else None, prev_addr if r.has_prev else None)
    return out


@pytest.mark.parametrize("block", [1, 7, 100, 86_400])
def test_blocked_lag_equals_plain_lag(spark, block):
    rng = random.Random(block)
    rows = []
    for i in range(600):
        card = 1 if rng.random() < 0.4 else rng.randint(2, 30)  # one hot card
        dt = rng.randint(0, 500)  # many ties in time
        addr = None if rng.random() < 0.2 else rng.randint(100, 105)
        rows.append((i, card, dt, addr))
    df = spark.createDataFrame(rows, "TransactionID long, card1 long, TransactionDT long, addr1 long")
    got = with_previous(df, ["card1"], ["TransactionDT", "addr1"], block_seconds=block).collect()
    got = {r.TransactionID: (r.has_prev, r.prev_TransactionDT, r.prev_addr1) for r in got}
    assert got == _expected(rows)


def test_blocked_lag_drops_copies_in_the_same_shuffle(spark):
    rows = [(1, 5, 10, 100), (1, 5, 10, 100), (2, 5, 20, 101), (3, 6, 5, None), (3, 6, 5, None)]
    df = spark.createDataFrame(rows, "TransactionID long, card1 long, TransactionDT long, addr1 long")
    got = with_previous(df, ["card1"], ["TransactionDT", "addr1"], block_seconds=7, dedup=True).collect()
    assert sorted((r.TransactionID, r.has_prev, r.prev_TransactionDT) for r in got) == [
        (1, False, None), (2, True, 10), (3, False, None)
    ]
