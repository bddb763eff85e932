"""Personal data in texts: fixed formats, then identifiers that share their contexts.

E-mail addresses, IP addresses, card and phone numbers in their usual formats are the
seeds. The two words before a seed are a lexical pattern. Spark scores the graph of
patterns and the identifiers they introduce in rounds: a pattern is as reliable for a kind
as its identifiers are, and an identifier as its best pattern. Identifiers that reliable
patterns give away count as seeds in the next round, so they lead to further patterns. In the
end reliable patterns mark identifiers of a similar shape that no fixed format covers, such as
a phone number without a country code. Those that mostly stand after such patterns are marked
wherever else they stand. Dates and spans of years are no phone numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed, pack_row, text_of, unpack_row

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 5
# Seeds of one kind that a pattern must have introduced, and how reliable it must be.
MIN_SEEDS = 5
MIN_RELIABILITY = 0.8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
_PART = re.compile(r"\(?[0-9][().0-9/-]*")
# 19 digits, the most in a card number, with a space after each but the last.
MAX_LENGTH = 37
_YEAR = r"(?:1[5-9]|20)[0-9]{2}"
_DATE = rf"{_YEAR}[./-][0-9]{{1,2}}[./-][0-9]{{1,2}}|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-]{_YEAR}|{_YEAR}\x20?[/-]\x20?{_YEAR}"
# Shapes that an identifier of a kind can have outside the fixed formats.
SHAPES = {
    "email": re.compile(r"[\w.%+-]+(?:@|\[at\]|\(at\))[\w.-]+"),
    "ip": re.compile(r"[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9]){11,18}"),
    "phone": re.compile(rf"(?!(?:{_DATE})\Z)\(?[0-9](?:[\x20().0-9/-]{{4,18}})[0-9]"),
}
_SPAN = "struct<kind:int,start:int,end:int>"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    least, at = 0, text.find("@")
    while at >= 0:
        start = least + len(text[least:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        least = domain.end() if domain else at + 1
        if domain:
            yield start, least
        at = text.find("@", least)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Dotted numbers in fours; a longer chain is cut from the left."""
    for m in _DOTTED.finditer(text):
        parts = m.group().split(".")
        start = m.start()
        for i in range(0, len(parts) - 3, 4):
            own = parts[i : i + 4]
            end = start + len(".".join(own))
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in own):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_formats(text: str) -> list[Span]:
    """All identifiers in a fixed format as (kind, start, end), by start, then kind."""
    found = [(0, *s) for s in _emails(text)] + [(1, *s) for s in _addresses(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and _luhn(d):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m.group())) <= 15:
            found.append((3, *m.span()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def _context(text: str, start: int) -> str:
    """The two words before a place, in lower case and without punctuation around them."""
    before = text[max(0, start - 80) : start].split()[-2:]
    return " ".join(w.strip(".,;:!?\"'()[]*#").lower() for w in before)


def _spaced_numbers(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """(kind, start, end, whether it leads) of the numbers that parts with single spaces between them can form.

    Of the numbers in a run of parts, the longest from its start leads: the words before
    the run introduce it.
    """
    runs: list[list[tuple[int, int]]] = []
    for m in _PART.finditer(text):
        start, end = m.span()
        if start and (text[start - 1].isalnum() or text[start - 1] in "+@_") or text[end : end + 1].isalnum():
            continue
        if runs and runs[-1][-1][1] + 1 == start and text[start - 1] == " ":
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    for run in runs:
        for i in range(len(run) - 1):
            start = run[i][0]
            fits = []
            for j in range(i + 1, len(run)):
                word = text[start : run[j][1]].rstrip("(./-")
                if word.count(")") > word.count("("):
                    word = word.rstrip(")")
                if len(word) > MAX_LENGTH:
                    break
                if len(_digits(word)) >= 7:
                    fits += [(k, start, start + len(word)) for k in (2, 3) if SHAPES[KINDS[k]].fullmatch(word)]
            longest = max((end for _, _, end in fits), default=0)
            yield from ((*f, i == 0 and f[2] == longest) for f in fits)


def find_slots(text: str, seeds: list[Span]) -> list[tuple[int, int, int, str, str, bool]]:
    """(kind, start, end, identifier, context, seed) of the seeds and of similar words beside them.

    Numbers can have spaces inside. One within a longer run has no context of its own, but
    can be an identifier that is known from elsewhere.
    """
    slots = [(k, a, b, text[a:b], _context(text, a), True) for k, a, b in seeds]
    covered = sorted((a, b) for _, a, b in seeds)
    place, end = 0, -1
    for m in _MARKED.finditer(text):
        start = m.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        word = text[start:end]
        start += len(word) - len(word.lstrip("\"'[{<"))
        word = word.strip("\"'[{<>}],;:!?.")
        while place < len(covered) and covered[place][1] <= start:
            place += 1
        if len(word) < 6 or place < len(covered) and covered[place][0] < start + len(word):
            continue
        context = _context(text, start)
        for kind, name in enumerate(KINDS):
            if SHAPES[name].fullmatch(word):
                slots.append((kind, start, start + len(word), word, context, False))
    place = 0
    for kind, start, end, leads in _spaced_numbers(text):
        while place < len(covered) and covered[place][1] <= start:
            place += 1
        if place == len(covered) or covered[place][0] >= end:
            slots.append((kind, start, end, text[start:end], _context(text, start) if leads else "", False))
    return slots


def _scan(docs: DataFrame) -> DataFrame:
    """(key, text's spans in fixed formats, slots) for every row of (doc_id, key, text)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [find_formats(t) for t in batch["text"]]
            slots = [find_slots(t, s) for t, s in zip(batch["text"], spans)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "spans": spans, "slots": slots})

    slot = "struct<kind:int,start:int,end:int,word:string,context:string,seed:boolean>"
    return docs.mapInPandas(scan, f"doc_id long, key string, spans array<{_SPAN}>, slots array<{slot}>")


def reliable_patterns(slots: DataFrame) -> DataFrame:
    """(context, kind) of the patterns that introduce identifiers of one kind reliably.

    `slots` has context, kind, word and seed. Copies of a text count once, as a pattern is
    judged by its distinct identifiers.
    """
    edges = slots.where("context <> ''").groupBy("context", "kind", "word").agg(F.max("seed").alias("seed"))
    edges = checkpointed(edges)
    all_words = edges.groupBy("context").agg(F.count_distinct("word").alias("words"))
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        sums = scored.groupBy("context", "kind").agg(
            F.sum("score").alias("sum"), F.count_if(F.col("score") >= MIN_RELIABILITY).alias("seeds")
        )
        patterns = sums.join(all_words, "context").select(
            "context", "kind", "seeds", (F.col("sum") / F.col("words")).alias("reliability")
        )
        patterns = patterns.where(F.col("seeds") >= MIN_SEEDS)
        words = edges.join(patterns, ["context", "kind"]).groupBy("kind", "word")
        words = words.agg(F.max("reliability").alias("best"))
        known = F.when(F.col("seed"), F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0)))
        scored = checkpointed(edges.join(words, ["kind", "word"], "left").withColumn("score", known).drop("best"))
    return patterns.where(F.col("reliability") >= MIN_RELIABILITY).select("context", "kind")


def _found_by_context(scanned: DataFrame) -> DataFrame:
    """(key, found): the spans, in each text that has any, of identifiers that reliable patterns gave away anywhere."""
    slots = scanned.select("key", F.explode("slots").alias("s")).select("key", "s.*")
    others = slots.where(~F.col("seed"))
    patterns = reliable_patterns(slots).withColumn("introduced", F.lit(True))
    others = others.join(patterns, ["context", "kind"], "left")
    known = others.groupBy("kind", "word").agg(F.count("*").alias("all"), F.count("introduced").alias("given_away"))
    known = known.where("given_away > 0").select("kind", "word", F.expr("2 * given_away >= all").alias("everywhere"))
    found = others.join(known, ["kind", "word"]).where("everywhere OR introduced")
    # One word can fit several kinds; the first listed keeps it.
    spans = found.groupBy("key", "start", "end").agg(F.min("kind").alias("kind"))
    return spans.groupBy("key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))


def _keyed(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    whole = text_of(text)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.md5(whole).alias("key"), whole.alias("text"))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, formats, found) for every document, each an array of (kind, start, end).

    `formats` are the identifiers in fixed formats and `found` those that only their
    context gives away; `kind` is the place in `KINDS` and the ends are exclusive code
    points. Missing texts count as empty and have neither. Repeated rows stay.
    """
    scanned = checkpointed(_scan(_keyed(docs, text, doc_id)))
    found = _found_by_context(scanned)
    none = F.array().cast(f"array<{_SPAN}>")
    return scanned.join(found, "key", "left").select(
        "doc_id", F.col("spans").alias("formats"), F.coalesce("found", none).alias("found")
    )


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), s["kind"].alias("k"), s["end"].alias("b"))))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["k"]), s["a"].cast("string"), s["b"].cast("string"))), ","
    )


def _redact(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with every identifier in `text` replaced by its kind, such as [EMAIL].

    Where identifiers overlap, one mark covers them together. Missing texts stay missing
    and all other columns are kept.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, found: pd.Series) -> pd.Series:
        def of(t: str | None, more: list | None) -> str | None:
            if t is None:
                return None
            extra = [(s["kind"], s["start"], s["end"]) for s in more] if more is not None else []
            return _redact(t, find_formats(t) + extra)

        return pd.Series([of(t, m) for t, m in zip(texts, found)], dtype=object)

    found = _found_by_context(checkpointed(_scan(_keyed(docs, text, doc_id)).select("key", "slots")))
    packed = pack_row(docs, key=F.md5(text_of(text)), content=F.col(text)).join(found, "key", "left")
    names = docs.columns
    return unpack_row(packed, names, **{text: redacted("content", "found")}).select(*names)


def count_kinds(spans: Column) -> dict[str, Column]:
    """How many spans there are of each kind."""

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return {name: count(kind) for kind, name in enumerate(KINDS)}
