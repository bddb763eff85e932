"""Packing tokenized documents into sequences: first-fit decreasing in random groups."""

from __future__ import annotations

import base64
import os
from array import array
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
# What a group of documents holds on average, at most, in rows and in bytes of text.
GROUP_DOCUMENTS = 1024
GROUP_BYTES = 16 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary cuts text into words before it merges bytes.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The encoder for a file of token ranks; control strings in a text are ordinary text."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


class FirstFit:
    """Bins in a row under a tournament tree that knows the largest room in each subtree."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> int:
        """The first bin with room for `length`, which it then takes up."""
        room, i = self.room, 1
        while i < self.leaves:
            i *= 2
            if room[i] < length:
                i += 1
        place = i - self.leaves
        room[i] -= length
        while i > 1:
            i //= 2
            room[i] = max(room[2 * i], room[2 * i + 1])
        return place


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """The bin of every item; items are placed from the longest to the shortest."""
    bins = FirstFit(len(lengths), capacity)
    places = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        places[i] = bins.put(lengths[i])
    return places


def pack_documents(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    stretch: Column | None = None,
    ranks_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """The pieces of all documents, each with its place (`sequence_id`, `offset`) and `ids`.

    A document is its token ids and one end id. It is cut into full sequences and a rest,
    and the rests fill up sequences in random groups of about a thousand documents, fewer
    where texts are long (`group_bytes`), so that packing needs one shuffle and no task sees
    more than its groups. `ids` are unsigned 32-bit little-endian numbers. `stretch`, a
    number from 0, keeps an order that the documents already have: only documents of one stretch share a sequence, and
    `sequence_id` rises with it. A missing text counts as an empty one;
    repeated rows are packed as often as they come; other columns are not returned.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    part = F.lit(0) if stretch is None else F.coalesce(stretch, F.lit(0))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), part.cast("long").alias("part")
    )
    size = rows.agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"), F.count_distinct("part").alias("parts")
    ).first()
    parts = max(size.parts, 1)
    groups = max(1, -(-size.rows // parts // GROUP_DOCUMENTS), -(-(size.bytes or 0) // parts // group_bytes))

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        encode = tokenizer(path).encode_ordinary
        pieces, rests = [], []
        for of, content in zip(rows["doc_id"], rows["text"]):
            ids = array("I", encode(content))
            ids.append(END_ID)
            for start in range(0, len(ids), sequence_tokens):
                piece = ids[start : start + sequence_tokens]
                if len(piece) < sequence_tokens:
                    rests.append(len(pieces))
                pieces.append([of, start, len(piece), piece.tobytes(), len(ids), 0, 0])
        first = (int(group[0]) * groups + int(group[1])) << 24
        places = first_fit_decreasing([pieces[i][2] for i in rests], sequence_tokens)
        filled = [0] * (max(places, default=-1) + 1)
        for i, place in zip(rests, places):
            pieces[i][5:] = first + place, filled[place]
            filled[place] += pieces[i][2]
        full = first + len(filled)
        for piece in pieces:
            if piece[2] == sequence_tokens:
                piece[5], full = full, full + 1
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})

    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))
    return rows.groupBy("part", group.alias("group")).applyInPandas(pack, PIECES)
