"""Source differences, test passages and whitening against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardrisk.llm import decontamination, divergence, whitening

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORDS = ["ba", "Ke", "ÉÀ", "li", "mo", "tu", "ra", "x9", "77", "文字", "n-o"]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _share(count, size, terms):
    return 1 + 10**9 * (count + 5) // (size + 5 * terms)


def _plain_audit(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        own |= {None: sum(own.values(), Counter())}
        share = {s: [_share(c[t], sum(c[k] for k in kept), len(kept)) for t in kept] for s, c in own.items()}
        far = [(-sum(abs(a - b) for a, b in zip(share[source], share[s])), s) for s in own if s not in (None, source)]
        more = [(b - a, t) for t, a, b in zip(kept, share[source], share[None]) if a > b and own[source][t]]
        for part, found in (("pair", sorted(far)), ("term", sorted(more)[:top])):
            yield from ((lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found))


def test_source_differences_equal_a_plain_count(spark):
    rng = random.Random(1)
    many = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [(" ".join(rng.choices(many, range(1, 301), k=rng.randint(0, 60))), "en", rng.choice("abcd")) for _ in range(400)]
    rows += [(_text(rng, 30), None, rng.choice(["a", "", None])) for _ in range(20)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("seul", "fr", "b"), ("x" * 100000, "en", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    got = divergence.audit_sources(docs, min_docs=3, top_terms=7).collect()
    assert sorted(map(tuple, got)) == sorted(_plain_audit(rows, 3, 7))
    assert divergence.audit_sources(docs.where("false")).collect() == []


def _plain_hits(text, passages):
    words = [w.translate(LOWER) for w in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
    found = [(i, p) for p in passages for i in range(len(words) - len(p) + 1) if tuple(words[i : i + len(p)]) == p]
    hit = {i + k for i, p in found for k in range(len(p))}
    return [words[i] for i in sorted(hit)], sorted({item for _, p in found for item in passages[p]})


def test_passages_equal_a_plain_search(spark):
    rng = random.Random(2)
    # Made-up test items: long and short ones, a repeated one, and some without words.
    items = [(i, _text(rng, rng.choice([3, 5, 12, 40]))) for i in range(12)]
    items += [(50, items[3][1].upper()), (51, None), (52, " ?! "), (None, "only here once"), items[0]]
    passages = defaultdict(set)
    for item, text in items:
        words = [w.translate(LOWER) for w in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
        for i in range(max(1, len(words) - 9) if words else 0):
            passages[tuple(words[i : i + 10])].add("" if item is None else str(item))
    texts = [None, "", "?", "Only here, ONCE!", "y" * 100000] + [_text(rng, 60) for _ in range(40)]
    texts += [f"{_text(rng, 5)}; {rng.choice(items[:12])[1]}. {_text(rng, 9)}" for _ in range(20)] + [_text(rng, 20000)]
    schema = "doc_id long, text string, found string, row int"
    docs = spark.createDataFrame([(i % 60, t, "f", 1) for i, t in enumerate(texts)], schema).repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.ITEM_WORDS, 60):
        out = decontamination.find_test_passages(docs, tests, item_words=size).collect()
        assert len(out) == len(texts) and {(r.found, r.row) for r in out} == {("f", 1)}
        for r in out:
            spans = " ".join(r.text[s.start : s.end] for s in r.test_spans)
            expected, holders = _plain_hits(r.text, passages)
            assert [w.translate(LOWER) for w in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", spans)] == expected
            assert sum(s.end - s.start for s in r.test_words) == len(expected) and r.test_items == holders
    assert {tuple(r.test_items) for r in decontamination.find_test_passages(docs, tests.where("false")).collect()} == {()}
    assert decontamination.find_test_passages(docs.where("false"), tests).collect() == []


def test_characteristic_polynomial_and_repeated_roots(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(-9, 9, (6, 4)).astype(object)
    matrix = a @ a.T
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found[:2] == [0, 0] and np.allclose(np.array(found[::-1], float), np.poly(matrix.astype(float)), atol=1e-3)
    matrix = np.diag([5, 5, 2, 5, 0]).astype(object)
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, matrix), 9)
    assert [n / (1 << b) for n, b in roots] == [5, 5, 5, 2]
    components = whitening.components_of(matrix, roots)
    assert np.allclose(components @ components.T, np.eye(4)) and np.allclose(components[:3, 2], 0)


@pytest.mark.parametrize("width", [1, 5, 40])
def test_whitened_vectors_equal_the_plain_eigenvectors(spark, width):
    rng = np.random.default_rng(width)
    good = (rng.normal(size=(300, width)) @ rng.normal(size=(width, width))).round(3).tolist()
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [nan] * width, [inf] + [0.0] * (width - 1), [None] * width, [0.0] * (width + 1)]
    rows = [(i, v, "w") for i, v in enumerate([*good, good[0], *bad])]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")).collect()
    assert sorted(r.vec_id for r in out) == list(range(301)) and {r.vector for r in out} == {"w"}
    x = np.floor(64 * np.array([r.embedding for r in out])).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(width, width))
    order = np.argsort(-values)[:32]
    plain = (x - x.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order])
    assert np.allclose(np.abs(plain), np.abs([r.whitened for r in out]), atol=1e-6)
    assert np.allclose(out[0].explained, values[order] / values.sum()) and out[0].identity_error < 1e-9
    assert [int(r.deviation) for r in out] == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_have_no_components(spark):
    rows = spark.createDataFrame([([1.0, 1e30],)] * 3, "embedding array<double>")
    out = whitening.whiten(rows).collect()
    assert len(out) == 3 and {(len(r.whitened), r.deviation) for r in out} == {(0, 0)}
    assert whitening.whiten(rows.where("false")).collect() == []
