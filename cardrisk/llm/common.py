"""Helpers that the text operators share: reading, words, row packing, checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hash buckets that a key's running total is split into.
BUCKETS = 4096

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """A text column in which a missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` names it.

    Array functions evaluate what their lambdas contain for every element; binding the
    value as a lambda variable keeps an expensive one (the words of a text) out of that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space, in order."""
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def window_hashes(words: Column, width: int) -> Column:
    """A hash of each run of `width` consecutive words (fewer words: one hash of all).

    Every word is hashed once and the runs combine those hashes.
    """

    def of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def pack_row(df: DataFrame, **needed: Column) -> DataFrame:
    """The whole input row as one struct `row`, beside the columns an operator works on.

    Working columns can then have any name without meeting one of the input's own.
    """
    row = F.struct("*") if df.columns else F.struct(F.lit(True).alias("none"))
    return df.select(row.alias("row"), *[c.alias(n) for n, c in needed.items()])


def unpack_row(packed: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The input's columns followed by the results; a result replaces a column of its name."""
    taken = {n.lower() for n in results}
    kept = [F.col("row")[c].alias(c) for c in columns if c.lower() not in taken]
    return packed.select(*kept, *[c.alias(n) for n, c in results.items()])


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared folder for stored tables.

    It comes from `spark.checkpoint.dir`. Only where the session names none does a folder
    in the warehouse serve.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(base or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)



def running_total(rows: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """The rows with `name`: what `value` adds up to over all earlier rows of the same `key`.

    Rows follow each other by a hash of the `order` columns, which mixes them well. Totals
    run inside hash buckets and are shifted by the sums of the buckets before, so no task
    sorts all rows of a key. With a value of 1 it is a gapless number from 0.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(BUCKETS))
    dealt = rows.withColumn("bucket", bucket)
    sums = dealt.groupBy(key, "bucket").agg(F.sum(value).alias("total"))
    before = F.expr(f"sum(total) OVER (PARTITION BY {key} ORDER BY bucket) - total")
    shifts = sums.select(F.col(key).alias("of_key"), F.col("bucket").alias("of_bucket"), before.alias("before"))
    within = F.expr(
        f"sum({value}) OVER (PARTITION BY {key}, bucket ORDER BY {', '.join(order)}"
        f" ROWS UNBOUNDED PRECEDING) - {value}"
    )
    match = F.col(key).eqNullSafe(F.col("of_key")) & (F.col("bucket") == F.col("of_bucket"))
    joined = dealt.withColumn("within", within).join(shifts, match)
    return joined.select(*rows.columns, (F.col("before") + F.col("within")).cast("long").alias(name))
