"""Approximate jobs meet their stated error bounds against exact computations."""

from __future__ import annotations

import bisect

from cardrisk.plans import ingestion, patterns
from cardrisk.sources.tables import transactions


def test_quantiles_within_rank_window(spark, medium_dir):
    amounts = sorted(r[0] for r in transactions(spark, medium_dir, ["TransactionAmt"]).select("TransactionAmt").collect())
    n = len(amounts)
    for r in ingestion.approx_amount_quantiles(spark, medium_dir).collect():
        lo = bisect.bisect_left(amounts, r.value) + 1  # ranks spanned by this value (1-based)
        hi = bisect.bisect_right(amounts, r.value)
        assert lo <= hi, "value must be an actual amount"
        target = r.quantile * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_shared_devices_bounds(spark, medium_dir):
    exact = {r.device_key: (r.distinct_customer_proxies, r.tx_count)
             for r in patterns.shared_devices(spark, medium_dir, 1).collect()}
    approx = {r.device_key: (r.approx_customers, r.tx_count)
              for r in ingestion.approx_shared_devices(spark, medium_dir).collect()}
    for key, (n, tx) in exact.items():
        if n >= 3 * 1.05:
            assert key in approx and approx[key][1] == tx
        if n < 3 * 0.95:
            assert key not in approx
    close = [abs(approx[k][0] - exact[k][0]) <= 0.05 * exact[k][0] for k in approx]
    assert sum(close) >= 0.95 * len(close)


def test_customer_count_bounds(spark, medium_dir):
    rows = {r.segment: r for r in ingestion.approx_customer_count(spark, medium_dir).collect()}
    tx = transactions(spark, medium_dir, ["ProductCD", "card1"]).toPandas()
    tx["segment"] = tx.ProductCD.str.strip(" ").str.upper().replace("", None)
    exact = tx.groupby("segment", dropna=False).agg(n=("card1", "nunique"), t=("card1", "size"))
    assert rows["ALL"].tx_count == len(tx)
    assert abs(rows["ALL"].approx_customers - tx.card1.nunique()) <= 0.02 * tx.card1.nunique()
    for seg, e in exact.iterrows():
        assert rows[seg].tx_count == e.t
        assert abs(rows[seg].approx_customers - e.n) <= 0.02 * e.n
