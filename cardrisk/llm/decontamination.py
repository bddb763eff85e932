"""Documents that hold passages of test questions or answers.

A test item and a document are compared by their words: runs of digits, ASCII letters (in
lower case) and other non-ASCII characters. Every ten words in a row of an item are a
passage; a shorter item is one passage. All passages go into one Aho-Corasick automaton.
Each word of the items is one symbol there, and a word that no item has is a symbol that
fits none, so one pass over a document's symbols finds every passage at whole words only.
The words found are traced back to their places in the original text.

The items travel to every task. Their size is checked: beyond `ITEM_WORDS` words they go in
several parts, each with an automaton and a pass of its own, and the results are the same.

Null texts have no words; an item without words has no passage and is never found. Equal
items are found together. An empty table of items or documents gives documents without
finds, or no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed, pack_row, text_of, unpack_row

PASSAGE_WORDS = 10
# Words of the test items that one automaton holds.
ITEM_WORDS = 500_000
RUNS = "array<struct<start: int, end: int>>"
FOUND = f"struct<n_words: int, words: {RUNS}, spans: {RUNS}, items: array<string>>"

# Letters A-Z in lower case, a blank for all other ASCII but digits; other bytes stay.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
# Symbols are characters; these code points are no characters of their own.
SURROGATES = range(0xD800, 0xE000)
UNKNOWN = "\0"


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


COLUMNS = ["n_words", "words", "spans", "items"]


class PassageFinder:
    """The automaton of some test items' passages."""

    def __init__(self, items: list[tuple[str, str]], width: int = PASSAGE_WORDS):
        self.symbols: dict[bytes, str] = {}
        holders: dict[str, set[str]] = {}
        for item_id, text in items:
            symbols = "".join(map(self._symbol, words_of(text)))
            for i in range(max(1, len(symbols) - width + 1) if symbols else 0):
                holders.setdefault(symbols[i : i + width], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for passage, ids in holders.items():
            self.automaton.add_word(passage, (len(passage), ids))
        self.automaton.make_automaton()
        self.empty = not holders

    def _symbol(self, word: bytes) -> str:
        number = len(self.symbols) + 1
        return self.symbols.setdefault(word, chr(number if number < SURROGATES.start else number + len(SURROGATES)))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Where passages lie, as (first word, word after the last), and whose they are."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.empty:
            symbols = "".join(map(self.symbols.get, words, repeat(UNKNOWN)))
            for last, (length, ids) in self.automaton.iter(symbols):
                runs.append((last + 1 - length, last + 1))
                items |= ids
        return runs, items


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as runs that neither overlap nor touch, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


@lru_cache(maxsize=1)
def _finder(items: Broadcast, width: int) -> PassageFinder:
    return PassageFinder(items.value, width)


def _scanner(items: Broadcast, width: int) -> Callable[..., Column]:
    """A function of a text and what other parts of the items have found in it."""

    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        finder = _finder(items, width)
        for batch in batches:
            yield pd.DataFrame([_result(finder, *row) for row in zip(*batch)], columns=COLUMNS)

    return F.pandas_udf(scan, FOUND)


def _result(finder: PassageFinder, text: str, starts: list[int], ends: list[int], known: list[str]) -> tuple:
    words = words_of(text)
    runs, items = finder.find(words)
    runs = merge_runs([*zip(starts, ends), *runs])
    if not runs:
        return len(words), [], [], []
    places = [m.span() for m in WORD.finditer(text)]
    return len(words), runs, [(places[a][0], places[b - 1][1]) for a, b in runs], sorted(items.union(known))


def find_test_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id",
    width: int = PASSAGE_WORDS, item_words: int = ITEM_WORDS,
) -> DataFrame:
    """Every document with `n_words`, `test_words`, `test_spans` and `test_items`.

    `n_words` counts its words. The others are the runs of words (start, end) that lie in passages of test items, the same as
    places in the text (code points), and the ids of these items as sorted text.
    """
    spark = docs.sparkSession
    tests = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), text_of(item_text).alias("text")
    ).distinct()
    # A word takes at least two bytes with the blank after it.
    size = tests.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    parts = int(size // item_words) + 1
    packed = pack_row(docs, text=text_of(text)).withColumn("found", F.lit(None).cast(FOUND))
    for part in range(parts):
        own = tests.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        scan = _scanner(spark.sparkContext.broadcast([tuple(r) for r in own]), width)
        if part:
            # Stored between the passes, so that a task holds one automaton at a time.
            packed = checkpointed(packed)
        known = [F.coalesce(c, F.array()) for c in ("found.words.start", "found.words.end", "found.items")]
        packed = packed.withColumn("found", scan("text", *known))
    return unpack_row(
        packed, docs.columns,
        n_words=F.col("found.n_words").cast("long"), test_words=F.col("found.words"), test_spans=F.col("found.spans"), test_items=F.col("found.items"),
    )
