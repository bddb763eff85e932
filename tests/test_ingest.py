"""Ingestion from CSV: fixed schema, missing columns, quarantine reasons, copies, reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardrisk.sources.ingest import MissingColumnsError, ingest_identity, ingest_transactions

HEADER = (
    "TransactionID,isFraud,TransactionDT,TransactionAmt,ProductCD,card1,card4,card6,"
    "addr1,addr2,dist1,P_emaildomain,R_emaildomain"
)
# Rows made up for the test: a copy, rule-breaking rows and odd text that must stay unchanged.
ROWS = [
    "1,0,86400,10.5,W,100,visa,debit,200,87,,mail.example,",
    "1,0,86400,10.5,W,100,visa,debit,200,87,,mail.example,",
    "2,1,86500,99.99, c ,101, VISA ,Credit,,,3.5,,post.example",
    "3,2,86600,5,W,102,visa,debit,,,,,",
    "4,0,86700,-1,W,103,visa,debit,,,,,",
    "5,0,86800,7,,104,visa,debit,,,,,",
    "6,0,86900,7,H,,visa,debit,,,,,",
    "7,0,notanumber,7,H,105,visa,debit,,,,,",
]


def _csv(lines):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "transactions.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_transactions_csv(spark):
    path = _csv([HEADER, *ROWS])
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "ingested")
    table, quarantine = ingest_transactions(spark, path, out)
    rows = {r.TransactionID: r for r in table.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[2].ProductCD == " c " and rows[2].card4 == " VISA " and rows[2].addr1 is None
    assert rows[2].dist1 == 3.5 and rows[1].R_emaildomain is None
    reasons = {r.TransactionID: r.reasons for r in quarantine.collect()}
    assert reasons[3] == ["invalid_isFraud"]
    assert reasons[4] == ["negative_TransactionAmt"]
    assert reasons[5] == ["null_ProductCD"]
    assert reasons[6] == ["null_card1"]
    assert reasons[7] == ["null_TransactionDT"]
    again, _ = ingest_transactions(spark, path, out)
    assert sorted(r.TransactionID for r in again.collect()) == [1, 2]


def test_missing_columns_are_named(spark):
    path = _csv(["TransactionID,isFraud,TransactionDT,TransactionAmt,ProductCD", "1,0,86400,1.0,W"])
    with pytest.raises(MissingColumnsError) as err:
        ingest_transactions(spark, path, os.path.join(tempfile.mkdtemp(prefix="run-"), "x"))
    for name in ["card1", "card4", "card6", "P_emaildomain", "R_emaildomain"]:
        assert name in str(err.value)


def test_identity_csv_keeps_orphans_and_drops_copies(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "identity.csv")
    with open(path, "w") as f:  # made-up identity rows
        f.write("TransactionID,id_01,id_30,id_31,DeviceType,DeviceInfo\n")
        f.write("1,-5.0,Windows 10,chrome,desktop,Windows\n1,-5.0,Windows 10,chrome,desktop,Windows\n")
        f.write("999,,,,mobile, iOS Device \n,,,,mobile,x\n")
    table, quarantine = ingest_identity(spark, path, os.path.join(folder, "out"))
    rows = {r.TransactionID: r for r in table.collect()}
    assert sorted(rows) == [1, 999] and rows[999].DeviceInfo == " iOS Device "
    assert [r.reasons for r in quarantine.collect()] == [["null_TransactionID"]]
