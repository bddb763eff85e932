"""The most common values of columns with very many different ones, within a stated error.

Each task keeps a frequent-items sketch of fixed size per column. Its counts are off by at most
3.5 / its size of all rows, however many values there are. Sketches are combined in groups
before the last step, so that no task meets those of all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 64
# Spark tracks three quarters of a sketch's size, at most this many items.
MOST_TRACKED = 1_000_000


def _tracked(error: float) -> int:
    """Items to track so that counts are off by at most `error` of the rows."""
    size = 1 << math.ceil(math.log2(3.5 / error))
    tracked = size * 3 // 4
    if tracked > MOST_TRACKED:
        raise ValueError(f"an error of {error} would need {tracked} tracked items; at most {MOST_TRACKED} are possible")
    return tracked


def frequent_values(df: DataFrame, columns: dict[str, Column], share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """(column_name, value, approx_count) for every value that at least `share` of the rows have.

    Values below `share` - `error` are never returned. `columns` gives text columns by name;
    null and empty values count as rows only.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, not {error}")
    tracked, most = _tracked(error / 2), math.ceil(1 / (share - error)) + 1
    values = df.select(
        F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("part"),
        *[F.when(c != "", c).alias(f"c{i}") for i, c in enumerate(columns.values())],
    )
    names = range(len(columns))
    parts = values.groupBy("part").agg(
        F.count("*").alias("n"),
        *[F.expr(f"approx_top_k_accumulate(c{i}, {tracked}) FILTER (WHERE c{i} IS NOT NULL)").alias(f"c{i}") for i in names],
    )
    whole = parts.agg(F.sum("n").alias("n"), *[F.expr(f"approx_top_k_combine(c{i}, {tracked})").alias(f"c{i}") for i in names])
    found = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.expr(f"approx_top_k_estimate(c{i}, {most})").alias("items"))
          for i, c in enumerate(columns)]
    )
    rows = whole.select("n", F.explode(found).alias("f")).select("n", "f.column_name", F.explode("f.items").alias("v"))
    often = F.col("v.count") >= (share - error / 2) * F.col("n")
    return rows.where(often).select("column_name", F.col("v.item").alias("value"), F.col("v.count").alias("approx_count"))
