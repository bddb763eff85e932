"""Mixing sources to target weights by Pfair scheduling.

Each source's documents form blocks of about equal size. With a share w of all blocks, the
j-th block (from 0) is released at time j / w and due at (j + 1) / w. Serving the released
block with the earliest deadline keeps every source within one block of its share at all
times. The order repeats after as many blocks as the weights add up to, so the driver plans
one such period and Spark places all blocks from it. When a source runs out, a new plan
serves the others by their weights: every document has exactly one place.

Only the largest sources are planned on the driver. The others share one more stream, which has
the sum of their weights. Inside it they are scheduled in the same way by tasks, in groups of
about a hundred, and the groups again, so a source keeps within one block of its share of its
group, however many sources there are. Rows without a source are one source with no name.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed, pack_row, running_total, text_of, unpack_row

BLOCK_SIZE = 1 << 18
PERIOD = 1000
# Streams that are scheduled together.
MAX_STREAMS = 100
STRETCH = "first long, after long, start long, period long, slots array<long>"


def pfair_slots(weights: list[int]) -> list[list[int]]:
    """For each source its times, in order, within a period of sum(weights) slots."""
    period = sum(weights)
    waiting = [(0, -(-period // w), i, 0) for i, w in enumerate(weights)]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    slots: list[list[int]] = [[] for _ in weights]
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, due, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (due, i, j))
        _, i, j = heapq.heappop(ready)
        slots[i].append(now)
        if j + 1 < weights[i]:
            release, due = (j + 1) * period // weights[i], -(-(j + 2) * period // weights[i])
            heapq.heappush(waiting, (release, due, i, j + 1))
    return slots


def plan(blocks: list[int], weights: list[int]) -> list[tuple[int, int, int, int, int, list[int]]]:
    """(source, first block, block after the last, start, period, slots) for each stretch.

    Within a stretch, block first + m of a source lies at
    start + (m div n) * period + slots[m mod n], with n slots in a period.
    """
    done, start, out = [0] * len(blocks), 0, []
    while active := [i for i, n in enumerate(blocks) if done[i] < n]:
        slots = pfair_slots([weights[i] for i in active])
        period = sum(weights[i] for i in active)

        def last(i: int, own: list[int]) -> int:
            rounds, rest = divmod(blocks[i] - done[i] - 1, len(own))
            return rounds * period + own[rest]

        length = 1 + min(last(i, own) for i, own in zip(active, slots))
        rounds, rest = divmod(length, period)
        for i, own in zip(active, slots):
            served = rounds * len(own) + bisect_left(own, rest)
            if served:
                out.append((i, done[i], done[i] + served, start, period, own))
            done[i] += served
        start += length
    return out


def _slot() -> Column:
    """Where a `block` lies by the stretch that it is joined to."""
    return F.expr(
        "start + (block - first) div size(slots) * period"
        " + element_at(slots, cast((block - first) % size(slots) AS int) + 1)"
    )


def _in_parts(shares: list[float]) -> list[int]:
    """Positive whole weights that add up to about `PERIOD`."""
    return [max(1, round(PERIOD * x / sum(shares))) for x in shares]


def smoothed_weights(
    docs: DataFrame, size: Column, source: str = "source", exponent: float = 0.5, streams: int = MAX_STREAMS
) -> dict[str | None, int]:
    """Target weights in proportion to each source's total size to the power `exponent`.

    The largest `streams` sources get a weight of their own, in parts of `PERIOD`; the key None
    holds the sum for all others, if there are any.
    """
    totals = docs.groupBy(text_of(source).alias("source")).agg(F.sum(size).alias("total"))
    totals = checkpointed(totals.select("source", F.pow(F.greatest("total", F.lit(1)), F.lit(exponent)).alias("share")))
    largest = totals.orderBy(F.desc("share"), "source").limit(streams).collect()
    shares = {r.source: r.share for r in largest}
    others = totals.where(~F.col("source").isin(list(shares))).agg(F.sum("share")).first()[0] if shares else None
    if others is not None:
        shares[None] = others
    return dict(zip(shares, _in_parts(list(shares.values()))))


def _schedule_group(streams: pd.DataFrame) -> pd.DataFrame:
    """The stretches of a group's streams, each with the group's own blocks and share."""
    found = plan(streams["blocks"].tolist(), _in_parts(streams["share"].tolist()))
    rows = pd.DataFrame(found, columns=["place", "first", "after", "start", "period", "slots"])
    rows["of"] = streams["of"].to_numpy()[rows["place"]]
    return rows.assign(
        parent=streams["parent"].iloc[0], parent_blocks=streams["blocks"].sum(), parent_share=streams["share"].sum()
    ).drop(columns="place")


def _merge_small_sources(placed: DataFrame, small: DataFrame) -> DataFrame:
    """`placed` with `block` as the place in the shared stream, for documents of small sources.

    `small` has (of, blocks, share) for each small source; `placed` names it in `of`, which is
    null for all other documents.
    """
    count = small.count()
    while count:
        groups = -(-count // MAX_STREAMS)
        parent = F.pmod(F.xxhash64("of"), F.lit(groups)).cast("string")
        schema = f"of string, parent string, parent_blocks long, parent_share double, {STRETCH}"
        stretches = small.withColumn("parent", parent).groupBy("parent").applyInPandas(_schedule_group, schema)
        stretches = checkpointed(stretches)
        served = stretches.drop("parent_blocks", "parent_share").withColumnRenamed("of", "served")
        joined = placed.join(served, F.expr("of = served AND block >= first AND block < after"), "left")
        moved = {"block": F.coalesce(_slot(), F.col("block")), "of": F.col("parent")}
        placed = joined.withColumns(moved).select(*placed.columns)
        small = stretches.select(
            F.col("parent").alias("of"), F.col("parent_blocks").alias("blocks"), F.col("parent_share").alias("share")
        ).distinct()
        count = small.count() if groups > 1 else 0
    return placed


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, int],
    size: Column,
    key: list[str],
    source: str = "source",
    block_size: int = BLOCK_SIZE,
    exponent: float = 0.5,
) -> DataFrame:
    """The documents with `mix_slot` and `mix_offset`, which together order the mix.

    `mix_slot` is the place of the document's block among all blocks and `mix_offset` its
    distance from the start of its source, in units of `size`. `weights` are positive
    integers by source. All other sources share the weight under None (1 if there is none), in
    proportion to their size to the power `exponent`. `key` names the columns that tell
    documents apart; they decide the order inside a source. A document longer than a block
    lies where it starts. No row is dropped or repeated.
    """
    names = [name for name in weights if name is not None]
    rest = len(names)
    own = text_of(source)
    known = F.create_map(*[F.lit(x) for pair in zip(names, range(rest)) for x in pair]) if names else None
    stream = F.coalesce(F.try_element_at(known, own), F.lit(rest)) if names else F.lit(rest)
    keys = {f"key{i}": F.col(k) for i, k in enumerate(key)}
    packed = pack_row(docs, own=own, stream=stream, size=size.cast("long"), **keys)
    placed = running_total(packed, "own", list(keys), "size", "offset")
    placed = placed.withColumn("block", F.floor(F.col("offset") / block_size))

    totals = packed.groupBy("own", "stream").agg(F.sum("size").alias("total"))
    totals = checkpointed(totals.withColumn("blocks", F.ceil(F.col("total") / block_size)))
    blocks = [0] * (rest + 1)
    for r in totals.groupBy("stream").agg(F.sum("blocks").alias("blocks")).collect():
        blocks[r.stream] = r.blocks
    if blocks[rest]:
        share = F.pow(F.greatest("total", F.lit(1)), F.lit(exponent))
        small = totals.where(F.col("stream") == rest).select(F.col("own").alias("of"), "blocks", share.alias("share"))
        placed = _merge_small_sources(placed.withColumn("of", F.when(F.col("stream") == rest, F.col("own"))), small)
        placed = placed.drop("of")
    found = plan(blocks, [weights[name] for name in names] + [weights.get(None, 1)])
    stretches = docs.sparkSession.createDataFrame(found, f"of long, {STRETCH}")
    # At most one stretch for each pair of streams, whatever the number of documents.
    served = placed.join(F.broadcast(stretches), F.expr("stream = of AND block >= first AND block < after"))
    return unpack_row(served, docs.columns, mix_slot=_slot(), mix_offset=F.col("offset"))
