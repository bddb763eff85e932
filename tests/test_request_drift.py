"""The drift report against counts taken by hand, and its laws on stored requests."""

from __future__ import annotations

import pytest

from cardrisk.operators.monitoring import request_drift

REQUEST = "request_id long, card1 long, product_cd string, card4 string, card6 string, p_emaildomain string, r_emaildomain string, transaction_amount double"
PAYMENT = "card1 long, ProductCD string, card4 string, card6 string, P_emaildomain string, R_emaildomain string, TransactionAmt double"


def test_counts_shares_and_distance(spark):
    # Made-up payments and requests.
    tx = spark.createDataFrame([(1, " w", "Visa", None, "a.example", "", 49.99), (2, "C", "visa ", "debit", None, None, 50.0)], PAYMENT)
    new = [(7, 1, "W", "visa", "debit", None, None, 1000.0), (8, 3, "W", "visa", "credit", None, None, 10.0)]
    rows = {(r.field, r.value): r for r in request_drift(spark.createDataFrame([*new, new[0]], REQUEST), tx, tx).collect()}
    assert rows["product_cd", "W"][2:] == (1, 2, 0.5, 1.0, 0.5)
    assert rows["product_cd", "C"][2:] == (1, 0, 0.5, 0.0, 0.5)
    assert rows["card4", "visa"][2:] == (2, 2, 1.0, 1.0, 0.0)
    assert rows["card6", "missing"].field_distance == 0.5
    assert rows["card_seen", "new"].request_count == rows["card_seen", "known"].request_count == 1
    assert {v for f, v in rows if f == "amount_bucket"} == {"lt_50", "50_100", "ge_1000"}


def test_no_requests_give_zero_shares(spark):
    tx = spark.createDataFrame([(1, "W", None, None, None, None, 1.0)], PAYMENT)
    rows = request_drift(spark.createDataFrame([], REQUEST), tx, tx).collect()
    assert len(rows) == 7 and all((r.request_count, r.request_share, r.field_distance) == (0, 0.0, 0.5) for r in rows)
