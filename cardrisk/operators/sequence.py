"""Previous-row lookups per key that stay balanced when one key is huge.

A plain `lag` over `Window.partitionBy(key)` sorts every row of a key in one task;
a card holding a third of the table would then be one task. Here rows are
partitioned by (key, time block) instead: the lag is taken inside each block, and
the first row of a block gets its predecessor from the last row of the key's
previous non-empty block. Block summaries are one row per (key, block), so the
only per-key window runs over at most (time span / block size) rows per key.
The result is exact: the same predecessor a single sorted pass would give.

Block size trades the largest task against the size of the block summary. With
one-hour blocks a card holding a tenth of a 182-day table puts about 1/44,000 of
all rows in its largest block, while ordinary cards, which pay in bursts within
an hour, add about one summary row per burst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SECONDS = 3_600


def with_previous(
    df: DataFrame,
    keys: list[str],
    carry: list[str],
    time_col: str = "TransactionDT",
    id_col: str = "TransactionID",
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
    dedup: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add `prev_<c>` for each column in `carry` and `has_prev`.

    Rows of each key are ordered by (time_col, id_col); `prev_<c>` is the value of the
    immediately preceding row (null values included), `has_prev` is false for a key's
    first row. With `dedup=True`, repeated copies of an id are dropped in the same
    shuffle (copies of an id are identical rows, so they share key and block). With
    `partitions`, the rows are dealt to so many tasks; otherwise Spark sets their number,
    and with it how many rows a task sorts.
    """
    blk = "__blk"
    order = [F.col(time_col), F.col(id_col)]
    base = df.withColumn(blk, F.floor(F.col(time_col) / F.lit(block_seconds)).cast("long"))
    parted = base.repartition(*([partitions] if partitions else []), *keys, blk)
    if dedup:
        parted = parted.dropDuplicates([*keys, blk, id_col])

    in_block = Window.partitionBy(*keys, blk).orderBy(*order)
    rows = parted.withColumns(
        {f"__lag_{c}": F.lag(c).over(in_block) for c in carry}
        | {"__first": F.lag(id_col).over(in_block).isNull()}
    )

    last_fields = [F.col(time_col), F.col(id_col), *[F.col(c) for c in carry if c != time_col]]
    blocks = parted.groupBy(*keys, blk).agg(F.max(F.struct(*last_fields)).alias("__last"))
    per_key = Window.partitionBy(*keys).orderBy(blk)
    blocks = blocks.select(*keys, blk, F.lag("__last").over(per_key).alias("__prev_last"))

    joined = rows.join(blocks, [*keys, blk], "left")
    first = F.col("__first")
    out = joined.withColumns(
        {
            f"prev_{c}": F.when(first, F.col(f"__prev_last.{c}")).otherwise(F.col(f"__lag_{c}"))
            for c in carry
        }
        | {"has_prev": F.when(first, F.col("__prev_last").isNotNull()).otherwise(F.lit(True))}
    )
    return out.drop(blk, "__first", "__prev_last", *[f"__lag_{c}" for c in carry])


def with_run_start(
    df: DataFrame,
    keys: list[str],
    gap: int,
    time_col: str = "TransactionDT",
    id_col: str = "TransactionID",
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add `run`, the (time, id) of the first row of each row's run, and what `with_previous` adds.

    A key's rows follow each other in one run while each comes less than `gap` after the
    one before. Every row finds its run's start in its own time block or, by a lookup over
    block summaries, in an earlier one, so no task orders all rows of a key.
    """
    prev = with_previous(df, keys, [time_col], time_col, id_col, block)
    first = ~F.col("has_prev") | (F.col(time_col) - F.col(f"prev_{time_col}") >= gap)
    starts = prev.withColumns(
        {
            "__blk": F.floor(F.col(time_col) / F.lit(block)).cast("long"),
            "__start": F.when(first, F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"))),
        }
    )
    in_block = Window.partitionBy(*keys, "__blk").orderBy(time_col, id_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.groupBy(*keys, "__blk").agg(F.max("__start").alias("__last")).select(
        *keys, "__blk", F.max("__last").over(earlier).alias("__carried")
    )
    found = starts.withColumn("__run", F.max("__start").over(in_block)).join(carried, [*keys, "__blk"], "left")
    return found.withColumn("run", F.coalesce("__run", "__carried")).drop("__run", "__carried", "__blk", "__start")
