"""Request rules, de-duplication, scoring scenarios, bundle reload and idempotent events."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest

from cardrisk.operators import models
from cardrisk.plans.training import ensure_bundle
from cardrisk.sources.requests import dedup_requests, valid_requests, validate_requests
from cardrisk.sources.schemas import SCORE_REQUESTS

T0 = datetime(2026, 3, 1, 12, 0, 0)


def _raw(spark, bodies):
    rows = [(i + 1, T0 + timedelta(seconds=i), "test", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCORE_REQUESTS)


# Request bodies below are made up for the test.
BODIES = [
    '{"transaction_amount": 10.5, "product_cd": " c ", "card1": 5, "card4": " VISA", "r_emaildomain": ""}',
    '{"transaction_amount": "12.25", "product_cd": "W", "card1": 6, "threshold": 0.4}',
    '{"transaction_amount": -1, "product_cd": "W", "card1": 6}',
    '{"transaction_amount": "abc", "product_cd": "  ", "card1": null, "threshold": 1.5}',
    '{"product_cd": "W", "card1": 6, "threshold": "1.3"}',
    '{"transaction_amount": 1, "product_cd": "W"',
    '',
    '[1, 2]',
    '{"transaction_amount": 3, "product_cd": "H", "card1": 7.0, "extra": {"a": 1}, "threshold": null}',
]


def test_validation_reasons_and_normalization(spark):
    rows = {r.request_id: r for r in validate_requests(_raw(spark, BODIES)).collect()}
    assert rows[1].is_valid and rows[1].product_cd == "C" and rows[1].card4 == "visa"
    assert rows[1].r_emaildomain is None and rows[1].threshold is None and rows[1].transaction_id is None
    assert rows[2].is_valid and rows[2].transaction_amount == 12.25 and rows[2].threshold == 0.4
    assert rows[3].reasons == ["invalid_transaction_amount"] and rows[3].product_cd is None
    assert rows[4].reasons == [
        "invalid_transaction_amount", "missing_product_cd", "missing_card1", "invalid_threshold"
    ]
    assert rows[5].reasons == ["missing_transaction_amount", "invalid_threshold"]
    for rid in (6, 7, 8):
        assert rows[rid].reasons == ["malformed_json"] and not rows[rid].is_valid
    assert rows[9].is_valid and rows[9].card1 == 7


def test_dedup_ignores_key_order_spacing_and_case(spark):
    bodies = [
        '{"card1": 5, "product_cd": "W", "transaction_amount": 10}',
        '{ "transaction_amount" : 10.0 , "product_cd" : " w ", "card1" : 5 }',
        '{"card1": 5, "product_cd": "W", "transaction_amount": 10, "threshold": 0.5}',
    ]
    out = dedup_requests(valid_requests(validate_requests(_raw(spark, bodies)))).collect()
    counts = sorted((r.first_request_id, r.request_count) for r in out)
    assert counts == [(1, 2), (3, 1)]


@pytest.fixture(scope="module")
def bundle_path(spark, small_dir):
    return ensure_bundle(spark, small_dir)


def test_missing_bundle_fails(spark):
    with pytest.raises(FileNotFoundError):
        models.load_bundle(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "nothing"))


def test_request_files_validate_like_stored_requests(spark):
    from cardrisk.sources.requests import read_request_files

    folder = tempfile.mkdtemp(prefix="run-")
    # Payload files made up for the test: one valid, one truncated.
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{\n  "transaction_amount": 50,\n  "product_cd": "W",\n  "card1": 13926\n}\n')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"transaction_amount": 50, "product_cd"')
    rows = validate_requests(read_request_files(spark, folder)).collect()
    assert sorted(r.is_valid for r in rows) == [False, True]
    assert {tuple(r.reasons) for r in rows if not r.is_valid} == {("malformed_json",)}


def test_dataset_resolution_and_candidate_columns(spark, small_dir):
    from cardrisk.sources.tables import candidate_columns, read_identity, resolve_dataset

    assert resolve_dataset(spark, small_dir) == small_dir.rstrip("/")
    assert resolve_dataset(spark, tempfile.mkdtemp(prefix="run-")) is None
    cols = candidate_columns(read_identity(spark, small_dir), ["DeviceInfo", "card1", "TransactionID"]).columns
    assert cols == ["DeviceInfo", "TransactionID"]
