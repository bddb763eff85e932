"""Chat formatting: conversations as marked-up training text with a loss mask.

    <|im_start|>user
    first text<|im_sep|>second text of the same speaker<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Only the answers themselves count for the loss, not the markers around or between them.
Texts cannot forge a marker: every `<|` in them gets a backslash inside (`<\\|`), and one
more where some stand there already, which `unescape` takes back exactly. Everything here
is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import let

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text in which no marker can occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _messages(turns: Column) -> Column:
    """Turns in order as (role, texts), where neighbours of one role share a message."""

    def of(sorted_turns: Column) -> Column:
        def opens(i: Column) -> Column:
            before, now = F.get(sorted_turns, i - 1)["role"], F.get(sorted_turns, i)["role"]
            return (i == 0) | (before != now)

        starts = F.filter(F.sequence(F.lit(0), F.size(sorted_turns) - 1), opens)

        def message(start: Column, i: Column, all_starts: Column) -> Column:
            end = F.coalesce(F.get(all_starts, i + 1), F.size(sorted_turns))
            own = F.slice(sorted_turns, start + 1, end - start)
            return F.struct(
                F.get(sorted_turns, start)["role"].alias("role"),
                F.transform(own, lambda t: escape(t["text"])).alias("texts"),
            )

        return let(starts, lambda s: F.transform(s, lambda start, i: message(start, i, s)))

    return let(F.sort_array(turns), of)


def _segments(message: Column) -> Column:
    """A message as pieces of text, each wholly inside or wholly outside the loss."""

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    learned = message["role"] == LEARNED_ROLE
    head = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
    texts = F.transform(
        message["texts"],
        lambda t, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), F.lit(False)), piece(t, learned)
        ),
    )
    return F.concat(F.flatten(texts), F.array(piece(F.lit(END + "\n"), F.lit(False))))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conv_id, formatted, segments) for every conversation.

    `formatted` is the whole training text and `segments` the same text cut into pieces
    (text, learned), of which the learned ones carry the loss. Turns sort by number, then
    role and text; repeated rows stay. Missing texts and roles count as empty, a missing
    turn number sorts first, and rows without a conversation form one of their own. Role
    names are URL-encoded, which leaves plain ones unchanged. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("t"),
    )
    grouped = rows.groupBy("conv_id").agg(F.collect_list("t").alias("turns"))
    segments = F.flatten(F.transform(_messages(F.col("turns")), _segments))
    return grouped.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""

    def turns(message: Column) -> Column:
        body = F.substring_index(message, START, -1)
        role = F.url_decode(F.substring_index(body, "\n", 1))
        texts = F.split(F.substr(body, F.instr(body, "\n") + 1), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    messages = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
