"""Tables with fixed, required columns that are found by name.

The data lies in a folder, and the catalog holds its name. A session whose catalog doesn't
know the table yet has it entered there, so later sessions find it whether or not the catalog
outlives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def open_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> DataFrame:
    """The named table, created without rows if it doesn't exist."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()} NOT NULL" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def append_rows(spark: SparkSession, name: str, rows: DataFrame, key: list[str]) -> int:
    """Add the rows whose key the named table doesn't hold; returns how many were added.

    A null in any column of any row refuses all of them and leaves the table as it was.
    """
    table = spark.table(name)
    rows = rows.select(*table.columns).persist()
    try:
        nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first().asDict()
        if empty := [c for c, n in nulls.items() if n]:
            raise ValueError(f"{name} refuses rows without a value in {', '.join(empty)}")
        new = rows.dropDuplicates(key).join(table.select(*key), key, "left_anti").select(*table.columns).persist()
        added = new.count()
        if added:
            new.write.insertInto(name)
        new.unpersist()
        return added
    finally:
        rows.unpersist()
