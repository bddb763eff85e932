"""K-d tree sharding: splits at weighted medians along the widest metadata dimension."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardrisk.llm.common import checkpointed, pack_row, unpack_row

# Digits of a key that one pass over the rows settles.
STEP_BITS = 14
KEY_BITS = 56
TIE_BITS = 28
# The most rows that one task sorts.
LOCAL_ROWS = 1 << 16


def _keys(dimensions: list[Column], tie: Column) -> list[Column]:
    """Each dimension as a non-negative 56-bit key: its value on a log scale, then the tie-breaker."""
    scale = float((1 << TIE_BITS) / 64)
    ties = F.shiftrightunsigned(F.xxhash64(tie), 64 - TIE_BITS)
    keys = []
    for value in dimensions:
        level = F.log2(F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0)) + 1.0)
        keys.append(F.shiftleft((level * scale).cast("long"), TIE_BITS).bitwiseOR(ties))
    return keys


def _widest(rows: DataFrame, n_dimensions: int) -> DataFrame:
    """(leaf, dimension, wanted) for every leaf: where its rows spread furthest, and the weight of its left part."""
    spans = [
        F.struct((F.max(F.col("keys")[d]) - F.min(F.col("keys")[d])).alias("span"), F.lit(-d).alias("d"))
        for d in range(n_dimensions)
    ]
    found = rows.groupBy("leaf", "parts").agg(F.array_max(F.array(*spans)).alias("widest"), F.sum("weight").alias("w"))
    share = F.expr("(parts + 1) div 2") / F.col("parts")
    return found.select("leaf", (-F.col("widest.d")).alias("dimension"), (F.col("w") * share).alias("wanted"))


def _weighted_cuts(rows: DataFrame, n_dimensions: int) -> DataFrame:
    """(leaf, dimension, cut): the key up to which a leaf's rows hold the wanted share of its weight.

    Each pass sums weights by the next digits of the key, for all leaves at once, and goes
    on inside the digit group that holds the cut: at most two to the power `STEP_BITS` sums
    per leaf, whatever the number of rows.
    """
    cuts = _widest(rows, n_dimensions).withColumn("cut", F.lit(0).cast("long"))
    key = F.get("keys", F.col("dimension"))
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        # One row per leaf, so at most as many as there are shards.
        near = rows.join(F.broadcast(cuts), "leaf").where(F.shiftright(key, shift + STEP_BITS) == F.col("cut"))
        sums = near.groupBy("leaf", "dimension", "wanted", F.shiftright(key, shift).alias("digits"))
        sums = sums.agg(F.sum("weight").alias("w"))
        before = F.sum("w").over(W.partitionBy("leaf").orderBy("digits")) - F.col("w")
        sums = sums.withColumn("rest", F.col("wanted") - before)
        # The last digits decide by the nearer side; before, by the group that is crossed.
        crossed = F.col("rest") < (F.col("w") if shift else F.col("w") / 2)
        group = F.struct("digits", "rest", crossed.alias("crossed"))
        first = F.min(F.when(crossed, group))
        sums = sums.groupBy("leaf", "dimension").agg(F.coalesce(first, F.max(group)).alias("at"))
        digits = F.col("at.digits") if shift else F.col("at.digits") - F.col("at.crossed").cast("long")
        cuts = sums.select("leaf", "dimension", F.col("at.rest").alias("wanted"), digits.alias("cut"))
    return cuts.drop("wanted")


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """The rows one level further down the tree; `parts` is how many shards a row's leaf will become."""
    others = [c for c in rows.columns if c not in ("leaf", "parts")]
    lower = F.expr("(parts + 1) div 2").cast("int")
    right = F.coalesce(F.get("keys", F.col("dimension")) > F.col("cut"), F.lit(False))
    parts = F.when(F.col("cut").isNull(), F.col("parts")).when(right, F.col("parts") - lower).otherwise(lower)
    joined = rows.join(F.broadcast(cuts), "leaf", "left")
    return joined.select(*others, (F.col("leaf") + F.when(right, lower).otherwise(0)).alias("leaf"), parts.alias("parts"))


def _subtree(rows: pd.DataFrame) -> pd.DataFrame:
    """All cuts below one leaf, found by sorting its rows: (level, leaf, dimension, cut)."""
    keys, weight = np.vstack(rows["keys"]), rows["weight"].to_numpy()
    cuts = []
    due = [(0, int(rows["leaf"].iloc[0]), int(rows["parts"].iloc[0]), np.arange(len(rows)))]
    while due:
        level, leaf, parts, inside = due.pop()
        if parts == 1 or not len(inside):
            continue
        dimension = int(np.argmax(np.ptp(keys[inside], axis=0)))
        own, lower = keys[inside, dimension], (parts + 1) // 2
        values, place = np.unique(own, return_inverse=True)
        w = np.bincount(place, weight[inside])
        # The first value that lies more to the right of the wanted weight than to its left.
        past = w.sum() * (lower / parts) - (np.cumsum(w) - w) < w / 2
        cut = int(values[np.argmax(past)]) - 1 if past.any() else int(values[-1])
        cuts.append((level, leaf, dimension, cut))
        due.append((level + 1, leaf, lower, inside[own <= cut]))
        due.append((level + 1, leaf + lower, parts - lower, inside[own > cut]))
    return pd.DataFrame(cuts, columns=["level", "leaf", "dimension", "cut"])


def kd_tree(rows: DataFrame, shards: int, n_dimensions: int, local_rows: int = LOCAL_ROWS) -> list[DataFrame]:
    """The tree's levels from the root down, each a stored table (leaf, dimension, cut).

    `rows` has `keys`, an array with one key per dimension, and `weight`. Those of a leaf
    whose key is at most `cut` stay in it, the others go to a new leaf. The two parts' weights
    are in proportion to the shards that each will become. Leaves of more than `local_rows`
    rows are cut by distributed sums; a smaller one gets its whole subtree in one task.
    """
    levels = []
    rows = checkpointed(rows.withColumns({"leaf": F.lit(0), "parts": F.lit(shards)}))
    while True:
        unfinished = rows.where("parts > 1")
        large = checkpointed(unfinished.groupBy("leaf").count().where(F.col("count") > local_rows).select("leaf"))
        if large.isEmpty():
            break
        levels.append(checkpointed(_weighted_cuts(unfinished.join(F.broadcast(large), "leaf"), n_dimensions)))
        rows = checkpointed(_descend(rows, levels[-1]))
    below = unfinished.groupBy("leaf").applyInPandas(_subtree, "level int, leaf int, dimension int, cut long")
    below = checkpointed(below)
    depth = below.agg(F.max("level")).first()[0]
    return levels + [below.where(F.col("level") == n).drop("level") for n in range(0 if depth is None else depth + 1)]


def shard_documents(
    docs: DataFrame,
    size: Column,
    dimensions: list[Column],
    group: Column,
    shards: int,
    local_rows: int = LOCAL_ROWS,
) -> DataFrame:
    """The documents with `shard`, 0 to `shards` - 1, in shards of nearly equal total `size`.

    A k-d tree cuts the documents at weighted medians, each time along the dimension of
    widest spread on a log scale, so that a shard holds documents of like metadata. Rows of
    one `group` lie in one shard if the dimensions depend on the group alone; a hash of the
    group decides between equal values. Missing and negative values count as 0. The tree is
    a table with a row per shard, so there can be many thousands of them.
    """
    keys = F.array(*_keys(dimensions, group))
    weight = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")
    levels = kd_tree(docs.select(keys.alias("keys"), weight.alias("weight")), shards, len(dimensions), local_rows)
    packed = pack_row(docs, keys=keys, leaf=F.lit(0), parts=F.lit(shards))
    for cuts in levels:
        packed = _descend(packed, cuts)
    return unpack_row(packed, docs.columns, shard=F.col("leaf").cast("int"))


def shard_for_bytes(docs: DataFrame, size: Column, dimensions: list[Column], group: Column, shard_bytes: int) -> DataFrame:
    """`shard_documents` that goes on splitting until the shards are down to about `shard_bytes`."""
    total = docs.agg(F.sum(size)).first()[0] or 0
    return shard_documents(docs, size, dimensions, group, max(1, -(-total // shard_bytes)))
