"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from itertools import accumulate, combinations
from random import Random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed, pack_row, unpack_row
from cardrisk.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = 16
# Rows that may share a join key on average before more, longer keys are used.
ROWS_PER_KEY = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as a signed integer.

    The ASCII-lower-cased words give overlapping shingles, repeats included (fewer words:
    one shingle of all; no word: fingerprint 0). A bit is set when it is set in more than
    half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle_words, len(ends)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], last)), np.uint64, len(last)
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    packed = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes))
    return int(packed.view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The `fingerprint` of each text as a bigint column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def fingerprint_text(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _key_masks(rows: int, max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within `max_bits` agree on at least one.

    The 64 bits are cut into blocks; `max_bits` differing bits touch at most as many
    blocks, so some choice of all the others agrees. More blocks give longer keys: as few
    are used as keep the rows per key small, which changes the cost and never the result.
    """
    blocks = max_bits + 2
    while rows / 2 ** (64 * (blocks - max_bits) / blocks) > ROWS_PER_KEY and blocks < 2 * max_bits + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(c)) for c in combinations(parts, blocks - max_bits)]


def _pivot_distances(fp: Column, first: int) -> Column:
    """Hamming distances to eight reference fingerprints, one in each byte of a bigint."""
    rng = Random(SEED)
    pivots = [_signed(rng.getrandbits(64)) for _ in range(PIVOTS)][first : first + 8]
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(pivots):
        distance = F.bit_count(fp.bitwiseXOR(F.lit(pivot))).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(distance, 8 * i))
    return packed


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints `fp` that differ in few bits.

    Pairs meet on an equal bit block, so no two rows are compared without a reason. Every
    fingerprint carries its Hamming distances to fixed reference fingerprints; by the
    triangle inequality a pair whose distances to any one of them differ by more than
    `max_bits` is discarded, and the exact bit distance decides on the rest. Each pair
    comes out once, at the first block choice on which it agrees.
    """
    masks = _key_masks(distinct.count(), max_bits)
    fp = F.col("fp")
    keys = F.array(
        *[F.struct(F.lit(i).alias("i"), fp.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]
    )
    tables = [_pivot_distances(fp, i).alias(f"p{i}") for i in range(0, PIVOTS, 8)]
    side = distinct.select("fp", *tables, F.explode(keys).alias("k")).select(
        "fp", *[f"p{i}" for i in range(0, PIVOTS, 8)], "k.i", "k.key"
    )
    coordinates = " AND ".join(
        f"abs((shiftright(l.p{p}, {8 * i}) & 127) - (shiftright(r.p{p}, {8 * i}) & 127)) <= {max_bits}"
        for p in range(0, PIVOTS, 8)
        for i in range(8)
    )
    first = " ".join(f"WHEN ((l.fp ^ r.fp) & {m}L) = 0 THEN {i}" for i, m in enumerate(masks))
    near = F.expr(
        f"l.i = r.i AND l.key = r.key AND l.fp < r.fp AND {coordinates}"
        f" AND bit_count(l.fp ^ r.fp) <= {max_bits} AND (CASE {first} END) = l.i"
    )
    return side.alias("l").join(side.alias("r"), near).select(
        F.col("l.fp").alias("a"), F.col("r.fp").alias("b")
    )


def _with_components(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root) of every distinct fingerprint in `marked`; linked ones share a root."""
    distinct = checkpointed(marked.select("fp").distinct())
    roots = connected_components(near_fingerprints(distinct, max_bits))
    joined = distinct.join(roots, distinct.fp == roots.node, "left")
    return joined.select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents link when their fingerprints differ in at most `max_bits` bits;
    `component_id` is the least doc_id that links lead to, the document's own included.
    Copies share a fingerprint and are compared once. Missing and empty texts have
    fingerprint 0 and link like any other; repeated rows come back as often as they were
    given; a missing doc_id never becomes a component's id while another is present.
    """
    marked = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fp")))
    roots = _with_components(marked, max_bits)
    least = marked.groupBy("fp").agg(F.min("doc_id").alias("least")).join(roots, "fp")
    ids = least.groupBy("root").agg(F.min("least").alias("component_id"))
    components = roots.join(ids, "root").select("fp", "component_id")
    return marked.join(components, "fp").select(
        "doc_id", fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents with one row of each group of linked ones: that of the least doc_id.

    Of rows that share that doc_id one stays. All columns are kept as they are.
    """
    marked = checkpointed(docs.select(F.col(doc_id).alias("id"), fingerprints(F.col(text), shingle_words).alias("fp")))
    least = marked.groupBy("fp").agg(F.min("id").alias("id")).join(_with_components(marked, max_bits), "fp")
    # A missing id sorts last, so that it stays only where its whole group has none.
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "fp")
    kept = least.groupBy("root").agg(F.min(order).alias("kept")).select("kept.id", "kept.fp")
    kept = kept.select(F.col("id").alias("kept_id"), F.col("fp").alias("kept_fp"))
    packed = pack_row(docs, id=F.col(doc_id), fp=fingerprints(F.col(text), shingle_words))
    # Joined on id and fingerprint: a large group of copies is spread over all tasks.
    match = packed.id.eqNullSafe(kept.kept_id) & (packed.fp == kept.kept_fp)
    first = F.expr("row_number() OVER (PARTITION BY id, fp ORDER BY id)")
    one = packed.join(kept, match, "left_semi").withColumn("copy", first).where("copy = 1")
    return unpack_row(one, docs.columns)
