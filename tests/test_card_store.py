"""Card statistics kept file by file equal those of one run over all files."""

from __future__ import annotations

import random
import re

import pytest

from cardrisk.sources import card_store
from cardrisk.sources.ingest import MissingColumnsError

SCHEMA = "TransactionID long, card1 long, isFraud int, TransactionAmt double, TransactionDT long, extra string"


def _rows(rng: random.Random, ids) -> list[tuple]:
    return [(i, rng.choice([1, 1, 2, i % 50]), rng.randint(0, 1), 1e6 + rng.randint(0, 999) / 100, rng.randint(0, 9999), "x") for i in ids]


def _stored(spark, store) -> dict[int, tuple]:
    return {r.customer_proxy: tuple(r) for r in card_store.read_card_statistics(spark, store).collect()}


def _assert_equal(a: dict[int, tuple], b: dict[int, tuple]) -> None:
    assert a.keys() == b.keys()
    for card, row in a.items():
        assert row == pytest.approx(b[card], rel=1e-12, abs=1e-6)


def test_statistics_do_not_depend_on_files_or_their_order(spark, tmp_path):
    rng = random.Random(1)
    rows = _rows(rng, [*range(300), *range(5_000_000, 5_000_100)])
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    card_store.add_transactions(spark, one, spark.createDataFrame(rows, SCHEMA))
    rng.shuffle(rows)
    # Ten files, so that parts are merged on the way; each repeats some rows of earlier ones.
    for i in range(10):
        file = rows[i * 40 : i * 40 + 40] + rng.sample(rows[: i * 40 + 1], min(9, i * 40 + 1)) + rows[i * 40 : i * 40 + 3]
        new = len({r[0] for r in rows[i * 40 : i * 40 + 40]})
        assert card_store.add_transactions(spark, many, spark.createDataFrame(file, SCHEMA)) == new
    _assert_equal(_stored(spark, many), _stored(spark, one))
    assert card_store.add_transactions(spark, many, spark.createDataFrame(rows, SCHEMA)) == 0
    _assert_equal(_stored(spark, many), _stored(spark, one))


def test_a_stopped_refresh_changes_nothing_until_it_is_run_again(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    rows = _rows(random.Random(2), range(40))
    first, second = (spark.createDataFrame(part, SCHEMA) for part in (rows[:20], rows[20:]))
    card_store.add_transactions(spark, store, first)
    before = _stored(spark, store)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(card_store, "_card_moments", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
        card_store.add_transactions(spark, store, second)
    assert _stored(spark, store) == before
    assert card_store.add_transactions(spark, store, second) == 20
    assert sum(r[1] for r in _stored(spark, store).values()) == 40


def test_an_empty_store_and_an_incomplete_file(spark, tmp_path):
    assert _stored(spark, str(tmp_path)) == {}
    with pytest.raises(MissingColumnsError, match="card1"):
        card_store.add_transactions(spark, str(tmp_path), spark.range(3).withColumnRenamed("id", "TransactionID"))


def test_a_file_is_compared_only_with_neighbouring_ids(spark, tmp_path):
    store = str(tmp_path)
    card_store.add_transactions(spark, store, spark.createDataFrame(_rows(random.Random(3), [1, 7_000_000]), SCHEMA))
    earlier = [p.name.removeprefix("part=") for p in (tmp_path / "rows").iterdir()]
    new = card_store._new_rows(spark, spark.createDataFrame(_rows(random.Random(3), [2]), SCHEMA), store, earlier)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*id_block#\d+L = 0", plan)
