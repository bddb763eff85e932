"""Bottom-k document fingerprints: mergeable sketches of a text's word shingles.

A fingerprint is the sorted array of the `k` least distinct hashes of the text's
overlapping word shingles (fewer words: one shingle of all; no word: an empty array).
Fingerprints of parts merge into that of the whole, and two of them give the resemblance
and containment of their texts. With fewer than `k` distinct shingles all figures are
exact. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import let, pack_row, text_of, unpack_row, window_hashes, words_of

SHINGLE_WORDS = 5
SIZE = 128
# Hashes keep 53 bits, which a double holds exactly.
HASH_BITS = 53
SALTS = 64


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The hashes of all overlapping shingles of `shingle_words` words, repeats included."""

    def of(words: Column) -> Column:
        hashes = window_hashes(words, shingle_words)
        kept = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
        return F.when(F.size(words) > 0, kept).otherwise(F.array().cast("array<bigint>"))

    return let(words_of(text), of)


def sketch(hashes: Column, size: int = SIZE) -> Column:
    """The `size` least distinct values of an array of hashes, in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together, from the sketches of each."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a sketch."""
    top = F.element_at(a, size).cast("double") / float(1 << HASH_BITS)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / top)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles that two texts have in common (two empty texts: 1)."""

    def of(least: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(least, a), b))
        return F.when(F.size(least) > 0, common / F.size(least)).otherwise(F.lit(1.0))

    return let(merge(a, b, size), of)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has (no shingle: 1)."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    share = F.least(common / distinct_shingles(a, size), F.lit(1.0))
    return F.when(F.size(a) > 0, share).otherwise(F.lit(1.0))


def as_text(a: Column) -> Column:
    """A sketch as one string: 14 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 14, "0")), "")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The sketch of a text's shingles."""
    return sketch(shingle_hashes(text, shingle_words), size)


def fingerprint_documents(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, size: int = SIZE
) -> DataFrame:
    """The documents with `fingerprint` and `shingles`, the estimated distinct shingle count.

    A missing text counts as an empty one. Equal texts have equal fingerprints.
    """
    packed = pack_row(docs, print=fingerprint(text_of(text), shingle_words, size))
    return unpack_row(
        packed, docs.columns, fingerprint=F.col("print"), shingles=distinct_shingles(F.col("print"), size)
    )


def merge_fingerprints(parts: DataFrame, keys: list[str], fingerprint: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint per key over all its parts, such as a source over its documents.

    Parts merge in salted groups before they meet, as arrays that stay `size` long, so a
    key that holds most rows is no more than `SALTS` arrays for its last task. Missing
    fingerprints count as empty; missing keys form a group of their own.
    """
    names = [f"key{i}" for i in range(len(keys))]
    zero = F.array().cast("array<bigint>")
    hashes = F.explode_outer(F.coalesce(F.col(fingerprint), zero)).alias("hash")
    rows = parts.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], hashes).distinct()
    # Only the least hashes of each key and salt go on; Spark applies the limit before it shuffles.
    salt = F.pmod(F.xxhash64("hash"), F.lit(SALTS)).alias("salt")
    by = ", ".join([*names, "salt"])
    ranked = rows.select("*", salt).withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY hash)"))
    merged = ranked.where(F.col("rank") <= size).groupBy(*names).agg(F.collect_list("hash").alias("hashes"))
    named = [F.col(n).alias(k) for k, n in zip(keys, names)]
    return merged.select(*named, sketch(F.col("hashes"), size).alias(fingerprint))
