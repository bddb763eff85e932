"""Idempotent table writes on any Hadoop-compatible file system.

A job's output lives under `<base>/<key>/attempt-<id>/`. A finished attempt carries
Spark's `_SUCCESS` marker; a rerun with the same key reads the finished attempt
instead of writing again, and an attempt cut short by a stop is simply ignored.
Nothing is ever deleted, so a rerun can neither double nor lose rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import run_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Length and modification time of every file under the given paths."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:absent")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total length of the files under a path."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def source_key(spark: SparkSession, path: str) -> str:
    """What names a growing source: a folder's path, so that files arriving later belong to it.

    A single file can't grow; another one in its place is another source.
    """
    return input_signature(spark, [path]) if is_file(spark, path) else path


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    for child in list_children(spark, base):
        if child.rsplit("/", 1)[-1].startswith("attempt-") and exists(spark, f"{child}/_SUCCESS"):
            return child
    return None


def write_table_once(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write `df` as Parquet under `base` unless a finished copy exists; return the table."""
    done = finished_attempt(spark, base)
    if done is None:
        done = f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)


def write_buckets_once(spark: SparkSession, df: DataFrame, base: str, key: str, buckets: int) -> DataFrame:
    """Write `df` as a table bucketed and sorted by `key` unless a finished copy exists; return it.

    Tables with the same key and number of buckets are joined and grouped by that key without
    a shuffle. Spark learns of the buckets from its catalog, so a session whose catalog doesn't
    know the finished copy yet has it entered there. `df` should be partitioned by `key` into
    as many partitions, so that each bucket is one file.
    """
    name = f"cardrisk_buckets_{run_key(base, buckets)}"
    done = finished_attempt(spark, base)
    if done is None:
        done = f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex}"
        rows = df.write.bucketBy(buckets, key).sortBy(key)
        rows.mode("errorifexists").option("path", done).format("parquet").saveAsTable(name)
    elif not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{done}'"
        )
    return spark.table(name)
