"""A hidden Markov language model over words, trained by Baum-Welch on Spark.

Every word belongs to a symbol, a hash class of its ending, so that the states' emission
table has a fixed size while the vocabulary grows with the corpus. A text's probability is
that of its symbols under the hidden Markov model times that of each word within its
symbol, which comes from word counts over the whole corpus:

    P(text) = P_hmm(symbols, end) * product of (count(word) + 1) / (count(symbol) + types(symbol) + 1)

The last summand in each denominator is the share of words that training never saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed

SYMBOLS = 2048
ENDING_BYTES = 4
END = SYMBOLS
STATES = 8
ROUNDS = 6
SEED_WORDS = 50
WINDOW = 128
CHUNK = 8192
# Words with more than this part of all tokens travel with the tasks: at most as many words.
FREQUENT_PART = 1 << 20


class Parameters(NamedTuple):
    """Start, transition and emission probabilities; emissions end with that of a text's end."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class _Vocabulary(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Tokens(NamedTuple):
    lengths: np.ndarray
    index: np.ndarray
    hashes: np.ndarray
    symbols: np.ndarray


def _tokens(texts: pd.Series) -> _Tokens:
    """The words of all texts as positions in tables of distinct words' hashes and symbols."""
    known = _Vocabulary()
    number = known.__getitem__
    parts = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        parts.append(np.fromiter(map(number, words), np.int32, len(words)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in known), np.uint64, len(known)).view(np.int64)
    symbols = np.fromiter((crc32(w[-ENDING_BYTES:]) % SYMBOLS for w in known), np.uint16, len(known))
    index = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return _Tokens(np.array([len(p) for p in parts], np.int64), index, hashes, symbols)


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, symbol, n) for every distinct word in the column `text`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            t = _tokens(batch["text"])
            n = np.bincount(t.index, minlength=len(t.hashes))
            yield pd.DataFrame({"hash": t.hashes, "symbol": t.symbols.astype(np.int32), "n": n})

    counted = docs.select("text").mapInPandas(count, "hash long, symbol int, n long")
    return counted.groupBy("hash").agg(F.min("symbol").alias("symbol"), F.sum("n").alias("n"))


def _encode(docs: DataFrame, counts: DataFrame, tokens: int) -> DataFrame:
    """Each document as symbols, with what frequent words add and the hashes of the others."""
    often = counts.where(F.col("n") * FREQUENT_PART > tokens).select("hash", "n").toPandas().sort_values("hash")
    frequent = docs.sparkSession.sparkContext.broadcast(
        (often["hash"].to_numpy(np.int64), np.log10(often["n"].to_numpy(np.float64) + 1))
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, logs = frequent.value
        for batch in batches:
            t = _tokens(batch["text"])
            place = np.minimum(np.searchsorted(hashes, t.hashes), max(len(hashes) - 1, 0))
            found = hashes[place] == t.hashes if len(hashes) else np.zeros(len(t.hashes), bool)
            value = np.where(found, logs[place], 0.0) if len(hashes) else np.zeros(len(t.hashes))
            ends = np.cumsum(t.lengths)
            symbols, rare = t.symbols[t.index], ~found[t.index]
            sums = np.concatenate([[0.0], np.cumsum(value[t.index])])
            rows = []
            for a, b in zip(ends - t.lengths, ends):
                own = t.hashes[t.index[a:b][rare[a:b]]]
                rows.append((symbols[a:b].tobytes(), b - a - len(own), sums[b] - sums[a], own))
            columns = ["symbols", "n_frequent", "frequent_log", "rare"]
            out = pd.DataFrame(rows, columns=columns)
            yield pd.concat([batch[["id", "doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    schema = (
        "id long, doc_id long, held_out boolean, symbols binary, n_frequent long, frequent_log double,"
        " rare array<long>"
    )
    numbered = docs.withColumn("id", F.monotonically_increasing_id())
    return checkpointed(numbered.mapInPandas(encode, schema))


def expected_counts(
    p: Parameters, windows: np.ndarray, after: np.ndarray, shared: int = 0
) -> tuple[np.ndarray, ...]:
    """Baum-Welch counts (starts, moves, emissions) of equally long stretches of symbols.

    A text begins after every end symbol, and at the start of a stretch where `after` says
    so; elsewhere a stretch begins in any state alike. Symbols above the end symbol pad.
    The last `shared` symbols begin the next stretch too: here only the moves to them count.
    """
    n, width = windows.shape
    states = len(p.start)
    emit = np.vstack([p.emit.T, np.ones(states)]).astype(np.float32)
    move, start = p.move.astype(np.float32), p.start.astype(np.float32)
    forward = np.empty((width, n, states), np.float32)
    scale = np.empty((width, n, 1), np.float32)
    ahead = np.where(after[:, None], start, np.float32(1 / states))
    for t in range(width):
        now = ahead * emit[windows[:, t]]
        scale[t] = now.sum(1, keepdims=True)
        forward[t] = now / scale[t]
        ahead = forward[t] @ move
        ahead[windows[:, t] == END] = start
    starts, moves = np.zeros(states), np.zeros((states, states))
    back = np.ones((n, states), np.float32)
    for t in range(width - 1, -1, -1):
        if t + 1 < width:
            later = emit[windows[:, t + 1]] * back / scale[t + 1]
            inside = (windows[:, t] < END) & (windows[:, t + 1] <= END)
            moves += move * (forward[t][inside].T @ later[inside])
            back = later @ move.T
            back[windows[:, t] >= END] = 1
        forward[t] *= back
    starts += forward[0][after].sum(0)
    for t in range(1, width - shared):
        starts += forward[t][(windows[:, t - 1] == END) & (windows[:, t] <= END)].sum(0)
    symbols = windows.T[: width - shared].ravel()
    held = forward[: width - shared].reshape(-1, states)
    emissions = [np.bincount(symbols, held[:, k], END + 2)[: END + 1] for k in range(states)]
    return starts, moves, np.array(emissions)


def _seeds(encoded: DataFrame) -> list[bytes]:
    """The symbols of up to one text for each state, no two alike, from those of `SEED_WORDS` words if possible."""
    words = F.least(F.length("symbols") / 2, F.lit(SEED_WORDS))
    texts = encoded.where("length(symbols) > 0").groupBy(F.xxhash64("symbols").alias("hash"))
    texts = texts.agg(F.max(words).alias("words"), F.min("id").alias("id"))
    ids = [r.id for r in texts.orderBy(F.desc("words"), "hash").limit(STATES).collect()]
    found = encoded.where(F.col("id").isin(ids)).select("id", "symbols").collect() if ids else []
    symbols = {r.id: bytes(r.symbols) for r in found}
    return [symbols[i] for i in ids]


def _train(encoded: DataFrame, shares: np.ndarray) -> Parameters:
    """Baum-Welch over all training texts, from sticky states that each favour one text's symbols.

    The texts that seed the states differ from each other; short ones serve where there are
    too few long ones. A small fixed disturbance keeps states apart that have no text.
    """
    emit = shares * np.random.default_rng(0).uniform(0.9, 1.1, (STATES, END + 1))
    emit /= emit.sum(1, keepdims=True)
    for k, symbols in enumerate(_seeds(encoded)):
        own = np.bincount(np.frombuffer(symbols, np.uint16), minlength=END + 1)
        emit[k] = 0.5 * emit[k] + 0.5 * own / own.sum()
    move = np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES)
    p = Parameters(np.full(STATES, 1 / STATES), move, emit)
    for _ in range(ROUNDS):
        total = _sum_counts(encoded, p)
        starts, moves, emissions = np.split(total, [1, 1 + STATES], axis=1)
        emissions = emissions + 100 * shares
        p = Parameters(
            (starts[:, 0] + 1) / (starts.sum() + STATES),
            (moves + 1) / (moves + 1).sum(1, keepdims=True),
            emissions / emissions.sum(1, keepdims=True),
        )
    return p


def _sum_counts(encoded: DataFrame, p: Parameters) -> np.ndarray:
    """Expected counts over all rows, one line per state: a start, the moves, the emissions."""
    width = 1 + STATES + END + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((STATES, width))
        for batch in batches:
            texts = [np.append(np.frombuffer(s, np.uint16), np.uint16(END)) for s in batch["symbols"]]
            stream = np.concatenate(texts)
            stream = np.append(stream, np.full(-len(stream) % WINDOW, END + 1, np.uint16))
            # Each stretch ends with the next one's first symbol, so that no move between two words is lost.
            windows = np.hstack([stream.reshape(-1, WINDOW), np.append(stream[WINDOW::WINDOW], END + 1)[:, None]])
            after = np.append(True, windows[:-1, -2] == END)
            for i in range(0, len(windows), CHUNK):
                starts, moves, emissions = expected_counts(p, windows[i : i + CHUNK], after[i : i + CHUNK], 1)
                total += np.hstack([starts[:, None], moves, emissions])
        yield pd.DataFrame({"counts": [total.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c) for c in rows["counts"])
        return pd.DataFrame({"counts": [total.tobytes()]})

    # Tables of one fixed size are added up in groups, so neither a task nor the driver gets all.
    parts = encoded.select("symbols").mapInPandas(partial, "counts binary")
    groups = parts.groupBy((F.spark_partition_id() % 64).alias("group")).applyInPandas(add, "counts binary")
    sums = [np.frombuffer(bytes(r.counts)) for r in groups.collect()]
    return sum(sums, np.zeros(STATES * width)).reshape(STATES, width)


def log10_forward(p: Parameters, texts: list[np.ndarray]) -> np.ndarray:
    """The exact log10 probability of each text's symbols and its end, by scaled forward steps."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    offsets = np.cumsum(lengths) - lengths
    stream = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, np.uint16)
    emit = np.ascontiguousarray(p.emit.T)
    ahead, total = np.tile(p.start, (len(texts), 1)), np.zeros(len(texts))
    going = len(texts)
    for t in range(lengths.max(initial=0)):
        while lengths[going - 1] <= t:
            going -= 1
        now = ahead[:going] * emit[stream[offsets[:going] + t]]
        scale = now.sum(1)
        total[:going] += np.log10(scale)
        ahead[:going] = (now / scale[:, None]) @ p.move
    total += np.log10(ahead @ emit[END])
    scores = np.empty(len(texts))
    scores[order] = total
    return scores


def score_documents(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, unigram_score (add-one word frequencies) and score. Missing
    texts count as empty ones, whose only token is the end; repeated rows are scored each.
    Without training texts all words are unseen. Words are told apart by a 64-bit hash.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    trained = rows.where(~F.col("held_out"))
    counts = checkpointed(count_words(trained))
    ends = trained.count()
    by_symbol = counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    n, types = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    for r in by_symbol:
        n[r.symbol], types[r.symbol] = r.n, r.types
    tokens, all_types = int(n.sum()) + ends, int(types.sum()) + (ends > 0)
    shares = np.append(n, ends) + 1.0
    shares /= shares.sum()
    encoded = _encode(rows, counts, tokens)
    p = _train(encoded.where(~F.col("held_out")), shares)
    within = np.log10(n + types + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [np.frombuffer(s, np.uint16) for s in batch["symbols"]]
            chain = log10_forward(p, texts) - np.array([within[t].sum() for t in texts])
            yield batch.drop(columns="symbols").assign(n_words=[len(t) for t in texts], chain=chain)

    fixed = ["id", "doc_id", "held_out", "n_frequent", "frequent_log"]
    schema = "id long, doc_id long, held_out boolean, n_frequent long, frequent_log double, n_words long, chain double"
    scored = encoded.select(*fixed, "symbols").mapInPandas(score, schema)
    rare = encoded.select("id", F.explode("rare").alias("hash")).join(counts, "hash")
    rare = rare.groupBy("id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    joined = scored.join(rare, "id", "left")
    logs = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    n_tokens = F.col("n_words") + 1
    known_end = F.lit(int(ends > 0))
    return joined.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + known_end).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + all_types + 1))).alias("unigram_score"),
        (F.col("chain") + logs).alias("score"),
    )
