"""Alerts for cards that pay many times within a short while, raised as payments stream in.

A card's payment raises an alert if it is at least the `min_tx`-th within `window` seconds
while the payment before it wasn't; an ongoing burst so raises one alert.

Payments are kept in Spark's keyed streaming state by group of cards and block of time. A block
also gets the cards' payments of the two windows before it, so it can be judged alone and no card's
whole history lies in one state. A state costs several calls between Python and Spark however
little it holds, so cards share one; each is still judged by itself. Once the stream's clock is
`keep` seconds past a block, a timer moves its payments from the state to a stored archive. A
payment that comes after that, however late, has its block judged again from the archive. Copies
fall together by TransactionID in either place.

Each micro-batch writes the alerts of the blocks that it changed; the last version of a block
holds. Batches are written once per batch id, so a restart neither loses nor doubles any.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cardrisk.sources.schemas import TRANSACTIONS
from cardrisk.streaming.changelog import latest, read_batches, write_batch
from cardrisk.streaming.jobs import file_stream, run_to_end, state_on_disk

# Windows that a block of time spans.
BLOCK_WINDOWS = 6
# Groups into which cards are dealt.
CARD_GROUPS = 64

# Spark asks for a stream's state from a Python process that has only the packages of the
# driver's environment, not those added to the session. What that process gets of this module
# is therefore sent along, not imported.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


KEY = {"card1": T.LongType(), "block": T.LongType()}
LONGS = T.ArrayType(T.LongType())
PAYMENTS = {"times": LONGS, "ids": LONGS, "amounts": T.ArrayType(T.DoubleType())}
ALERTS = T.ArrayType(
    _struct(
        TransactionID=T.LongType(), TransactionDT=T.LongType(), window_start=T.LongType(), window_amount=T.DoubleType()
    )
)
STATE = _struct(cards=LONGS, **PAYMENTS, alerted=LONGS)
OUTPUT = _struct(**KEY, kind=T.StringType(), **PAYMENTS, alerts=ALERTS)
ARCHIVE = _struct(**KEY, **PAYMENTS)
CHANGES = _struct(**KEY, alerts=ALERTS)

Payment = tuple[int, int, float]


def find_alerts(payments: Iterable[Payment], start: int, window: int, min_tx: int) -> list[tuple]:
    """The alerts at or after `start` among one card's payments (time, id, amount).

    `payments` has to reach back two windows before `start`.
    """
    rows = sorted({p[1]: p for p in payments}.values())
    times = [t for t, _, _ in rows]
    alerts, before = [], 0
    for i, (time, number, _) in enumerate(rows):
        first = bisect_left(times, time - window)
        if i + 1 - first >= min_tx > before and time >= start:
            alerts.append((number, time, times[first], math.fsum(r[2] for r in rows[first : i + 1])))
        before = i + 1 - first
    return alerts


def _by_card(payments: Iterable[tuple[int, Payment]]) -> dict[int, list[Payment]]:
    found = defaultdict(list)
    for card, payment in payments:
        found[card].append(payment)
    return found


class BurstState(StatefulProcessor):
    """Keeps a block's payments until the clock has passed it, and tells when a card's alerts change."""

    def __init__(self, window: int, min_tx: int, keep: int):
        self.window, self.min_tx, self.keep = window, min_tx, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("payments", STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        block = key[1]
        new = [(r.card1, (r.TransactionDT, r.TransactionID, r.TransactionAmt)) for r in rows]
        start = block * BLOCK_WINDOWS * self.window
        ends = (start + BLOCK_WINDOWS * self.window + self.keep) * 1000
        stored, alerted = [], set()
        if self.state.exists():
            cards, times, ids, amounts, before = self.state.get()
            stored, alerted = list(zip(cards, zip(times, ids, amounts))), set(before)
        elif timerValues.getCurrentWatermarkInMs() >= ends:
            for card, payments in _by_card(new).items():
                yield self._row(card, block, "late", payments)
            return
        else:
            self.handle.registerTimer(ends)
        changed = {card for card, _ in new}
        payments = list({p[1]: (card, p) for card, p in [*stored, *new]}.values())
        for card, own in _by_card(p for p in payments if p[0] in changed).items():
            alerts = find_alerts(own, start, self.window, self.min_tx) if len(own) >= self.min_tx else []
            if alerts or card in alerted:
                yield self._row(card, block, "alerts", [], alerts)
            (alerted.add if alerts else alerted.discard)(card)
        cards, found = zip(*payments)
        self.state.update((list(cards), *map(list, zip(*found)), sorted(alerted)))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        cards, times, ids, amounts, _ = self.state.get()
        self.state.clear()
        for card, payments in _by_card(zip(cards, zip(times, ids, amounts))).items():
            yield self._row(card, key[1], "archive", payments)

    def close(self) -> None:
        pass

    @staticmethod
    def _row(card: int, block: int, kind: str, payments: list[Payment], alerts: list[tuple] = ()) -> Row:
        times, ids, amounts = (list(c) for c in zip(*payments)) if payments else ([], [], [])
        return Row(card1=card, block=block, kind=kind, times=times, ids=ids, amounts=amounts, alerts=list(alerts))


def _judge_again(window: int, min_tx: int) -> Column:
    def judge(block, times, ids, amounts):
        return find_alerts(zip(times, ids, amounts), block * BLOCK_WINDOWS * window, window, min_tx)

    return F.udf(judge, ALERTS)("block", "times", "ids", "amounts")


def _late_changes(late: DataFrame, archive: DataFrame, window: int, min_tx: int) -> DataFrame:
    """Alerts of the archived blocks that late payments belong to."""
    blocks = [r["block"] for r in late.select("block").distinct().collect()]
    # The archive is stored by block, so this filter skips most of it.
    touched = archive.where(F.col("block").isin(blocks)).join(late.select("card1", "block"), ["card1", "block"], "left_semi")
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("times", "ids", "amounts")]
    rows = touched.select(*ARCHIVE.names).unionByName(late.select(*ARCHIVE.names)).groupBy("card1", "block").agg(*lists)
    return rows.select("card1", "block", _judge_again(window, min_tx).alias("alerts"))


def stream_card_alerts(
    spark: SparkSession, source: str, work: str, min_tx: int = 5, window: int = 3600, keep: int = 86_400,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the alert stream over all available files; returns every alert that holds now."""
    if min_tx < 2:
        raise ValueError(f"min_tx must be at least 2, not {min_tx}")
    width = BLOCK_WINDOWS * window
    own = F.floor(F.col("TransactionDT") / width)
    # The last two windows of a block also belong to the next one, as what came before it.
    blocks = F.array_distinct(F.array(own, F.floor((F.col("TransactionDT") + 2 * window) / width)))
    rows = file_stream(spark, source, TRANSACTIONS, max_files_per_trigger).withColumn(
        "time", F.timestamp_seconds("TransactionDT")
    )
    # The clock advances by the time column; without it in the rows, none of them is dropped as late.
    group = F.pmod(F.xxhash64("card1"), F.lit(CARD_GROUPS)).cast("int")
    dealt = rows.withWatermark("time", "0 seconds").select(
        group.alias("group"), F.explode(blocks).alias("block"), "card1", "TransactionDT", "TransactionID", "TransactionAmt"
    )
    found = dealt.groupBy("group", "block").transformWithState(
        BurstState(window, min_tx, keep), OUTPUT, outputMode="Append", timeMode="EventTime"
    )
    archive, changes = f"{work}/archive", f"{work}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            late = batch.where("kind = 'late'")
            changed = batch.where("kind = 'alerts'").select(*CHANGES.names)
            if not late.isEmpty():
                stored = read_batches(spark, archive, ARCHIVE, before=batch_id)
                changed = changed.unionByName(_late_changes(late, stored, window, min_tx))
            write_batch(spark, changed, changes, batch_id)
            moved = batch.where("kind != 'alerts'").select(*ARCHIVE.names)
            write_batch(spark, moved.sortWithinPartitions("block"), archive, batch_id)
        finally:
            batch.unpersist()

    with state_on_disk(spark):
        run_to_end(found, sink, f"{work}/checkpoint")
    current = latest(read_batches(spark, changes, CHANGES), ["card1", "block"])
    return current.select(F.col("card1").alias("customer_proxy"), F.explode("alerts").alias("a")).select(
        "a.TransactionID", "customer_proxy", "a.TransactionDT", "a.window_start", "a.window_amount"
    )
