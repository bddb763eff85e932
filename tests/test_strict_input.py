"""Input that must be refused, quarantined or kept exactly as it was given."""

from __future__ import annotations

import pytest

from cardrisk.operators import approx, profile
from cardrisk.sources.ingest import ingest_identity
from cardrisk.sources.requests import validate_requests


def test_quoted_csv_text_survives_and_unreadable_values_are_quarantined(spark, tmp_path):
    source = tmp_path / "identity.csv"
    source.write_text(
        "TransactionID,id_01,id_30,id_31,DeviceType,DeviceInfo\n"
        '1,0.5,"a, ""b""",c,mobile,"Mozilla ""X"", rv:1 \\ b"\n'
        "2,abc,,,,\n"
    )
    table, bad = ingest_identity(spark, str(source), str(tmp_path / "out"))
    row = table.collect()
    assert len(row) == 1 and row[0].id_30 == 'a, "b"' and row[0].DeviceInfo == 'Mozilla "X", rv:1 \\ b'
    assert [(r.TransactionID, r.reasons) for r in bad.collect()] == [(2, ["unreadable_id_01"])]


@pytest.mark.parametrize(
    ("fields", "reasons"),
    [
        ('"card1": 9007199254740993', []),
        ('"card1": " 123 "', []),
        ('"card1": "123.0"', []),
        ('"card1": "12a"', ["missing_card1"]),
        ('"card1": "1e999"', ["missing_card1"]),
        ('"card1": 1.5', ["missing_card1"]),
        ('"card1": 5, "threshold": "0.5"', []),
        ('"card1": 5, "threshold": "1.5"', ["invalid_threshold"]),
        ('"card1": 5, "threshold": true', ["invalid_threshold"]),
        ('"card1": 5, "transaction_amount": "12.5"', []),
        ('"card1": 5, "transaction_amount": "12.5d"', ["invalid_transaction_amount"]),
        ('"card1": 5, "transaction_amount": "Infinity"', ["invalid_transaction_amount"]),
    ],
)
def test_request_values(spark, fields, reasons):
    amount = "" if "transaction_amount" in fields else ', "transaction_amount": 3'
    body = '{"product_cd": "W", ' + fields + amount + "}"
    rows = [(1, None, "api", body), (2, None, "api", body + " x"), (3, None, "api", body + ", {}")]
    raw = spark.createDataFrame(rows, "request_id long, received_at timestamp, client string, body string")
    out = {r.request_id: r for r in validate_requests(raw).collect()}
    assert out[1].reasons == reasons and out[2].reasons == out[3].reasons == ["malformed_json"]
    if "9007199254740993" in fields:
        assert out[1].card1 == 9007199254740993


@pytest.mark.parametrize(
    ("given", "card"),
    [("9007199254740993", 9007199254740993), ("9007199254740993.0", 9007199254740993), ("123.0", 123), ("1.5e3", 1500)],
)
def test_whole_numbers_keep_all_digits_as_number_and_as_text(spark, given, card):
    body = '{"product_cd": "W", "transaction_amount": 3, "card1": %s, "transaction_id": %s, "threshold": "0.25"}'
    rows = [(1, None, "api", body % (given, given)), (2, None, "api", body % (f'"{given}"', f'" {given}"'))]
    raw = spark.createDataFrame(rows, "request_id long, received_at timestamp, client string, body string")
    out = validate_requests(raw).collect()
    assert [(r.card1, r.transaction_id, r.threshold) for r in out] == [(card, card, 0.25)] * 2


def test_unreachable_error_limits_are_refused(spark):
    with pytest.raises(ValueError, match="relative_error"):
        approx.approx_customer_count(spark.createDataFrame([("W", 1)], "ProductCD string, card1 long"), 0.001)


def test_empty_time_bins_are_listed(spark):
    rows = [(t, 0) for t in (1, 1, 1, 100)]
    out = profile.time_decile_summary(spark.createDataFrame(rows, "TransactionDT long, isFraud int"))
    bins = sorted(out.collect())
    assert [b.bin_index for b in bins] == list(range(len(bins))) and sum(b.tx_count for b in bins) == 4
