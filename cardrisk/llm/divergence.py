"""How far the sources of one language differ in their use of words.

Every term of a language gets a share in each source, smoothed and in billionths:
1 + floor(1e9 * (count + 5) / (N + 5 * V)), with N the source's kept words and V the kept
terms. Two sources differ by the sum of the differences of these shares.

Most terms occur only a few times in a source, so the counts take few values. For every
block of 64 terms a source therefore stores one bitset per count: the terms that it holds
exactly that often. ANDing two sources' bitsets and counting the bits tells for how many
terms a pair of counts occurs together, and each such cell adds its number of terms times
the difference of the two shares. The terms that a source lacks are the complement of its
bitsets. Blocks follow the terms' total count, which keeps the number of bitsets low.

Texts, languages and sources that are null count as empty ones. All arithmetic is in whole
numbers. A source without words still has a share in every term. Where a language keeps no
term, all its sources are equal (0). No table or an empty one gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed, text_of

SHARE_UNIT = 1_000_000_000
SMOOTHING = 5
# Blocks of 64 terms that one group of rows holds.
BLOCKS_PER_SLICE = 16
# Counted terms that a task keeps before it hands them on.
MOST_COUNTED = 500_000
# Cells of a comparison that are in memory at a time.
MOST_CELLS = 2_000_000

# Letters A-Z in lower case, a blank for all other ASCII; bytes of other characters stay.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: str) -> list[bytes]:
    """The runs of letters and non-ASCII characters, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each task's words and documents by language, source and term; a null term names the source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> pd.DataFrame:
        found = []
        for (lang, source), (words, docs) in counts.items():
            found.append((lang, source, None, 0, 0))
            found += [(lang, source, term.decode("utf-8", "replace"), n, docs[term]) for term, n in words.items()]
        counts.clear()
        return pd.DataFrame(found, columns=["lang", "source", "term", "n", "docs"])

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            words, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            before, terms = len(words), terms_of(text)
            words.update(terms)
            docs.update(set(terms))
            size += len(words) - before + 1
            if size > MOST_COUNTED:
                yield rows()
                size = 0
    yield rows()


def _share(count: Column, size: Column, terms: Column) -> Column:
    """The smoothed share in billionths; decimals keep products beyond 64 bits exact."""
    top = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    bottom = (size + SMOOTHING * terms).cast("decimal(20,0)")
    return F.call_function("div", top, bottom) + 1


def _block_cells(source: np.ndarray, share: np.ndarray, bits: np.ndarray, width: int) -> np.ndarray:
    """Differences summed over one block's terms for each pair of sources.

    Rows are a block's bitsets, sorted by source; the first of each source is the whole
    block with the share of terms it lacks, from which its other bitsets are taken away.
    """
    starts = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
    held = bits.copy()
    held[starts] = 0
    bits = bits.copy()
    bits[starts] &= ~np.bitwise_or.reduceat(held, starts)
    total = np.zeros((width, width), np.int64)
    step = max(1, MOST_CELLS // len(bits))
    for i in range(0, len(bits), step):
        part = slice(i, i + step)
        terms = np.bitwise_count(bits[part, None] & bits[None, :]).astype(np.int64)
        cells = terms * np.abs(share[part, None] - share[None, :])
        np.add.at(total, source[part], _by_source(cells, starts, source, width))
    return total


def _by_source(cells: np.ndarray, starts: np.ndarray, source: np.ndarray, width: int) -> np.ndarray:
    sums = np.zeros((len(cells), width), np.int64)
    sums[:, source[starts]] = np.add.reduceat(cells, starts, axis=1)
    return sums


def _compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of a language's sources over a slice of its terms."""
    names, number = np.unique(rows["source"].to_numpy(str), return_inverse=True)
    rows = rows.assign(number=number).sort_values(["block", "number", "whole"], ascending=[True, True, False])
    total = np.zeros((len(names), len(names)), np.int64)
    for _, own in rows.groupby("block", sort=False):
        bits = own["bits"].to_numpy(np.int64).view(np.uint64)
        total += _block_cells(own["number"].to_numpy(), own["share"].to_numpy(np.int64), bits, len(names))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "value": total[a, b]})


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    min_docs: int = 30, top_terms: int = 50,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part 'pair' ranks a source's distance from every other source of its language, part
    'term' the `top_terms` terms that it uses more than the language as a whole. Terms in
    fewer than `min_docs` documents of the language are left out.
    """
    rows = docs.select(text_of(lang).alias("lang"), text_of(source).alias("source"), text_of(text).alias("text"))
    counted = rows.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = checkpointed(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))

    # Numbers in order of the total count; a stored table keeps them the same for every use.
    kept = counted.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= min_docs).orderBy("lang", "total", "term")
    kept = checkpointed(kept.select("lang", "term", "total", F.monotonically_increasing_id().alias("id")))
    held = counted.join(kept, ["lang", "term"])

    langs = counted.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")), "lang", "left"
    ).na.fill(0, ["terms", "lang_size"])
    sources = counted.where("term IS NULL").select("lang", "source").join(
        held.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left"
    ).na.fill(0, ["size"]).join(langs, "lang")
    sources = checkpointed(sources)

    held = held.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "id", _share(F.col("n"), F.col("size"), F.col("terms")).alias("share"),
        _share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("lang_share"),
    )
    block, bit = F.shiftright("id", 6), F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    bitsets = held.groupBy("lang", block.alias("block"), "source", "share").agg(F.bit_or(bit).alias("bits"))
    # A language without terms keeps one empty block, so that its sources are compared, too.
    blocks = kept.groupBy("lang", block.alias("block")).agg(F.bit_or(bit).alias("bits")).unionByName(
        langs.where("terms = 0").select("lang", F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("bits"))
    )
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("size"), F.col("terms"))).otherwise(0)
    whole = blocks.join(sources.select("lang", "source", lacking.alias("share")), "lang")
    levels = bitsets.withColumn("whole", F.lit(False)).unionByName(whole.withColumn("whole", F.lit(True)))
    slices = levels.groupBy("lang", F.floor(F.col("block") / BLOCKS_PER_SLICE))
    pairs = slices.applyInPandas(_compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    gain = (F.col("share") - F.col("lang_share")).alias("value")
    terms = held.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), gain)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return ranked.unionByName(top.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")
