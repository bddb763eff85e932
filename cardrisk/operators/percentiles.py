"""Exact percentiles that no single task has to hold all values for.

Values are counted, and the counts fall into bands of a monotone scale, about a
thousandth of a value wide. Band totals tell which band holds each wanted rank; only
the values of those bands are then put in order, each band by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS_PER_UNIT = 1000


def exact_percentiles(
    rows: DataFrame, value: str, quantiles: dict[str, float], groups: list[str] | None = None
) -> DataFrame:
    """One row per group with a column for each quantile, interpolated between neighbours.

    Null values are left out; a group without values has no row. Without `groups` there is
    always one row, of nulls if there is no value.
    """
    groups = groups or []
    counts = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("__v"))
        .agg(F.count("*").alias("__n"))
        .withColumn("__band", F.floor(F.asinh("__v") * BANDS_PER_UNIT))
    )
    every = Window.partitionBy(*groups)
    bands = counts.groupBy(*groups, "__band").agg(F.sum("__n").alias("__size"))
    bands = bands.withColumns(
        {
            "__end": F.sum("__size").over(every.orderBy("__band").rowsBetween(Window.unboundedPreceding, 0)),
            "__total": F.sum("__size").over(every),
        }
    )
    wanted = []
    for name, q in quantiles.items():
        place = (F.col("__total") - 1) * F.lit(float(q))
        share = place - F.floor(place)
        wanted += [
            F.struct(F.lit(name).alias("name"), F.floor(place).alias("rank"), (1 - share).alias("weight")),
            F.struct(F.lit(name).alias("name"), F.ceil(place).alias("rank"), share.alias("weight")),
        ]
    start = F.col("__end") - F.col("__size")
    inside = F.filter(F.array(*wanted), lambda r: (r["rank"] >= start) & (r["rank"] < F.col("__end")))
    bands = bands.select(
        *[F.col(g).alias(f"__of_{g}") for g in groups], F.col("__band").alias("__of_band"),
        start.alias("__start"), inside.alias("__ranks"),
    ).where(F.size("__ranks") > 0)
    match = F.col("__band") == F.col("__of_band")
    for g in groups:
        match = match & F.col(g).eqNullSafe(F.col(f"__of_{g}"))
    in_band = Window.partitionBy(*groups, "__band").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(bands, match).withColumn("__upto", F.col("__start") + F.sum("__n").over(in_band))
    here = F.filter("__ranks", lambda r: (r["rank"] >= F.col("__upto") - F.col("__n")) & (r["rank"] < F.col("__upto")))
    found = placed.select(*groups, "__v", F.explode(here).alias("__r"))

    def of(name: str) -> F.Column:
        v = F.when(F.col("__r.name") == name, F.col("__v"))
        return F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.sum(v * F.col("__r.weight"))).alias(name)

    return found.groupBy(*groups).agg(*[of(name) for name in quantiles])
