"""Every operator and stage on nulls, empty and long texts, repeated rows and name clashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardrisk.llm import (
    chat,
    fingerprints,
    hidden_markov,
    mixing,
    packing,
    page_text,
    personal_data,
    quality,
    sharding,
    simhash,
)

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " row string, key string, id long, fp long, block long, stream int, size long, counts string, hash long"
)
GOOD = "The cat sat on the mat and it was glad to see that all of the other cats were there with it. "
OTHER = "Nobody had told her that a dog was in the garden, so she went out to look for it at once."


def _size():
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _rows():
    texts = [
        (1, GOOD + OTHER), (1, GOOD + OTHER), (2, None), (3, ""), (4, " \n\t "), (None, "one"), (None, None),
        (5, "word " * 30000), (6, "x" * 200000), (7, "9" * 50000), (8, "Ünïcödé 文字 \U0001f600 " * 40),
        (9, GOOD + "Write to ann.b@example.com or call +1 (017) 555-7713 today."), (10, GOOD + OTHER),
    ]
    return [(i, t, None, None if i == 4 else "a", None, "r", "k", 1, 2, 3, 4, 5, "c", 6) for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


ROW_PRESERVING = {
    "quality": lambda d: quality.judge_documents(d),
    "fingerprints": lambda d: fingerprints.fingerprint_documents(d),
    "near duplicates": lambda d: simhash.near_duplicates(d),
    "personal data": lambda d: personal_data.find_personal_data(d),
    "redaction": lambda d: personal_data.redact_personal_data(d),
    "language model": lambda d: hidden_markov.score_documents(d, F.col("doc_id") % 3 == 2),
    "mix": lambda d: mixing.mix_sources(d, {"a": 3, "b": 1}, _size(), ["doc_id", "text"], block_size=1000),
    "mix without weights": lambda d: mixing.mix_sources(d, {}, _size(), ["doc_id", "text"]),
    "shards": lambda d: sharding.shard_documents(d, _size(), [_size(), F.length("text")], F.xxhash64("text"), 4),
    "shards of a size": lambda d: sharding.shard_for_bytes(d, _size(), [_size()], F.xxhash64("text"), 50000),
    "pages": lambda d: page_text.extract_pages(d, "text", "lang"),
}


@pytest.mark.parametrize("name", ROW_PRESERVING)
def test_every_row_comes_back_once(odd, name):
    out = ROW_PRESERVING[name](odd)
    rows = out.collect()
    assert len(rows) == len(_rows())
    if "size" in out.columns:
        assert {r["size"] for r in rows} == {5} and {r["row"] for r in rows} == {"r"}


@pytest.mark.parametrize("name", ROW_PRESERVING)
def test_empty_table(odd, name):
    assert ROW_PRESERVING[name](odd.where("false")).collect() == []


def test_packing_places_every_token_once(odd):
    for docs, texts in ((odd, [t for _, t, *_ in _rows()]), (odd.where("false"), [])):
        pieces = packing.pack_documents(docs).collect()
        assert sum(p.start == 0 for p in pieces) == len(texts)
        assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)


def test_chat_with_missing_values(spark):
    schema = "conv_id long, turn long, role string, text string, turns string"
    # Made-up turns with missing values and a repeated row.
    rows = [(1, 0, "user", None, "x"), (1, 1, None, "a", "x"), (None, None, "assistant", "b", "x")] + [(2, 0, "user", "q", "x")] * 2
    out = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, schema)).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in out[1].turns] == [("user", ""), ("", "a")]
    assert [tuple(t) for t in out[2].turns] == [("user", "q")] * 2
    assert [tuple(t) for t in out[None].turns] == [("assistant", "b")]
    assert chat.format_conversations(spark.createDataFrame([], schema)).collect() == []


def test_stages_on_odd_and_empty_documents(spark, odd):
    for docs in (odd, odd.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "")
            assert out.columns == docs.columns
            out.collect()
        corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()


def test_stage_decisions(spark, odd):
    def ids(df):
        return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())

    kept = corpus_pipeline.keep_good_documents(spark, odd, "")
    assert {9, 10, 1} <= {i for _, i in ids(kept)} and 2 not in {i for _, i in ids(kept)}
    once = corpus_pipeline.keep_one_of_near_copies(spark, odd, "")
    assert ids(once).count((False, 1)) == 1 and (False, 10) not in ids(once)
    text = {r.doc_id: r.text for r in corpus_pipeline.redact(spark, odd, "").collect()}[9]
    assert text.endswith("Write to [EMAIL] or call [PHONE] today.")
    assert ids(corpus_pipeline.mix(spark, odd, "")) == ids(odd)
