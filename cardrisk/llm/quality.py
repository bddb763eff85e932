"""Quality rules for documents: a table of thresholds in one Spark projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import WORD_CHAR, let, pack_row, text_of, unpack_row, window_hashes, words_of

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Common function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORDS = [
    "the", "and", "of", "to", "in", "that", "is", "was", "for", "it", "with", "on", "are", "be",
    "der", "die", "das", "und", "ist", "den", "von", "mit", "ein", "eine", "zu", "für", "nicht", "auf",
    "le", "la", "les", "de", "et", "des", "un", "une", "est", "que", "dans", "pour", "qui", "pas",
    "el", "los", "las", "en", "y", "por", "con", "del", "se", "como", "una", "es",
]


class Rule(NamedTuple):
    """A measure must lie between `least` and `most`, both allowed; None: no bound."""

    measure: str
    least: float | None
    most: float | None


RULES = [
    Rule("n_words", 20, None),
    Rule("repeat_word_ratio", None, 0.3),
    Rule("mean_word_chars", 2, 12),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
]


def _repeated_words(words: Column) -> Column:
    """Words that lie in some window of eight words which the text has more than once."""

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next one, or all of its own.
        return F.aggregate(
            F.transform(
                starts,
                lambda s, i: F.least(
                    F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)
                ),
            ),
            F.lit(0),
            lambda total, n: total + n,
        )

    def repeated_starts(windows: Column) -> Column:
        def same(i: Column, x: Column) -> Column:
            return F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))

        repeated = F.filter(windows, lambda x, i: same(i - 1, x) | same(i + 1, x))
        return F.sort_array(F.transform(repeated, lambda x: x["start"]))

    def of(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        repeats = let(let(windows, repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeats).otherwise(F.lit(0))

    return F.when(F.size(words) > REPEAT_WINDOW, let(window_hashes(words, REPEAT_WINDOW), of)).otherwise(F.lit(0))


def _counts(text: Column) -> Column:
    """A struct of all counts that the rules need, each a bigint."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    stop_words = [*STOP_WORDS, *[w.capitalize() for w in STOP_WORDS]]

    def of(words: Column) -> Column:
        dup_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
        stops = F.filter(words, lambda w: w.isin(stop_words))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
            "n_repeat_words": _repeated_words(words),
            "n_stop_words": F.size(stops),
        }
        return F.struct(*[c.cast("long").alias(n) for n, c in counts.items()], dup_lines.alias("lines"))

    return let(words_of(text), of)


def _measures(c: Column) -> dict[str, Column]:
    """The value of every measure a rule can name, from the counts; ratios of nothing are 0."""

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    lines = c["lines"]
    return {
        "n_words": c["n_words"],
        "repeat_word_ratio": ratio(c["n_repeat_words"], c["n_words"]),
        "mean_word_chars": ratio(c["word_chars"], c["n_words"]),
        "symbol_ratio": ratio(c["n_symbols"], c["n_words"]),
        "stop_word_ratio": ratio(c["n_stop_words"], c["n_words"]),
        "dup_line_ratio": ratio(lines["n"] - lines["d"], lines["n"]),
    }


def failed_rules(counts: Column, rules: list[Rule]) -> Column:
    """The names of the measures that break their rule, in the order of the table."""
    measures = _measures(counts)

    def broken(rule: Rule) -> Column:
        value = measures[rule.measure]
        bounds = [value < rule.least] if rule.least is not None else []
        bounds += [value > rule.most] if rule.most is not None else []
        return F.when(reduce(lambda a, b: a | b, bounds, F.lit(False)), F.lit(rule.measure))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judge_documents(
    docs: DataFrame, text: str = "text", rules: list[Rule] | None = None, lang: str | None = None
) -> DataFrame:
    """The documents with their counts, `failed_rules` and `kept` (no rule failed).

    Counts: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words (words inside eight-word windows that occur again) and
    n_stop_words. A missing text counts as an empty one, which has no words and so fails
    the least length. No row is dropped and no other column changes.

    With a column `lang` of language codes, the share of stop words only counts against texts
    in a language whose stop words are listed.
    """
    code = F.lit(None) if lang is None else F.lower(lang)
    packed = pack_row(docs, counts=_counts(text_of(text)), lang=code.cast("string"))
    packed = packed.withColumn(
        # Bound once, so that a filter on the verdict doesn't count anew for every rule.
        "failed", let(F.col("counts"), lambda c: failed_rules(c, RULES if rules is None else rules))
    )
    if lang is not None:
        listed = F.col("lang").isin(STOP_WORD_LANGUAGES)
        others = F.array_remove("failed", "stop_word_ratio")
        packed = packed.withColumn("failed", F.when(listed, F.col("failed")).otherwise(others))
    c = F.col("counts")
    names = ["n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words"]
    return unpack_row(
        packed,
        docs.columns,
        **{n: c[n] for n in names},
        n_dup_lines=(c["lines"]["n"] - c["lines"]["d"]).cast("long"),
        failed_rules=F.col("failed"),
        kept=F.size("failed") == 0,
    )
