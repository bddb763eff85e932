"""Hourly payment volume that is published once, with corrections for what comes later.

The stream's clock is the latest TransactionDT read in earlier micro-batches. An hour closes
when the clock is `lateness` seconds past its end. Its figures are then added up from the
small per-batch sums of its payments and written to the `closed` table, where they stay as
they are. Payments of closed hours go to the `corrections` table. The end of the input closes
all hours that have payments; when the stream is continued, later files find them closed.

Copies are dropped by Spark's streaming de-duplication, whose state holds every TransactionID,
so a copy that comes after its hour has closed isn't booked either. Every table is written once
per micro-batch, and what a micro-batch does depends only on earlier ones: a batch that is run
again after a stop finds the same hours open and books nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions import hour_bucket
from cardrisk.operators.segments import fraud_indicator
from cardrisk.sources.schemas import TRANSACTIONS
from cardrisk.streaming.changelog import last_batch, read_batches, write_batch
from cardrisk.streaming.jobs import file_stream, run_to_end

HOUR = 3600
LONG_AGO = -(1 << 62)
SUMS = T.StructType(
    [
        T.StructField("hour_bucket", T.LongType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("fraud_tx_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
CLOCK = T.StructType([T.StructField("first_open", T.LongType())])


def _add_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("hour_bucket").agg(*[F.sum(c).alias(c) for c in SUMS.names[1:]])


class HourBooks:
    """The tables of one stream. A step is a micro-batch (even numbers) or an end of input (odd ones)."""

    def __init__(self, spark: SparkSession, work: str, lateness: int):
        self.spark, self.work, self.lateness = spark, work, lateness

    def first_open_hour(self, step: int) -> int:
        """The hour from which on hours are open when a step begins."""
        first = self._read("clock", CLOCK, step).agg(F.max("first_open")).first()[0]
        return LONG_AGO if first is None else first

    def _read(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        return read_batches(self.spark, f"{self.work}/{table}", schema, before)

    def _write(self, df: DataFrame, table: str, step: int) -> None:
        write_batch(self.spark, df, f"{self.work}/{table}", step)

    def book(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's payments and close the hours that its clock has passed."""
        step = 2 * batch_id
        sums = batch.groupBy(hour_bucket("TransactionDT").alias("hour_bucket")).agg(
            F.count("*").alias("tx_count"),
            F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
            F.sum("TransactionAmt").alias("total_amount"),
            F.max("TransactionDT").alias("latest"),
        )
        sums = sums.persist()  # one row per hour
        try:
            is_open = F.col("hour_bucket") >= (self.first_open_hour(step))
            self._write(sums.where(~is_open).select(*SUMS.names), "corrections", step)
            self._write(sums.where(is_open).select(*SUMS.names), "pending", step)
            latest = sums.agg(F.max("latest")).first()[0]
            if latest is not None:
                self.close(step, (latest - self.lateness) // HOUR)
        finally:
            sums.unpersist()

    def close(self, step: int, first_open: int) -> None:
        """Publish the hours before `first_open` that are open yet."""
        since = self.first_open_hour(step)
        if first_open > since:
            due = self._read("pending", SUMS, step + 1).where(F.col("hour_bucket").between(since, first_open - 1))
            self._write(_add_up(due), "closed", step)
            # Written last: until then, the hours count as open and a rerun closes them.
            self._write(self.spark.createDataFrame([(first_open,)], CLOCK), "clock", step)

    def close_all(self) -> None:
        """Publish all hours with payments, as the input has ended."""
        last_hour = self._read("pending", SUMS).agg(F.max("hour_bucket")).first()[0]
        if last_hour is not None:
            self.close(last_batch(self.spark, f"{self.work}/pending") + 1, last_hour + 1)

    def result(self) -> DataFrame:
        """One row per hour: what was published, what came later, and both together."""
        closed = self._read("closed", SUMS).withColumn("published", F.col("tx_count"))
        late = self._read("corrections", SUMS).withColumn("published", F.lit(0))
        both = closed.unionByName(late).groupBy("hour_bucket").agg(
            F.sum("published").alias("closed_tx_count"), *[F.sum(c).alias(c) for c in SUMS.names[1:]]
        )
        return both.select(
            "hour_bucket",
            "closed_tx_count",
            (F.col("tx_count") - F.col("closed_tx_count")).alias("correction_tx_count"),
            *SUMS.names[1:],
        )


def stream_hourly_close(
    spark: SparkSession, source: str, work: str, lateness: int = HOUR, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Book all available files and return the state of the books."""
    books = HourBooks(spark, work, lateness)
    rows = file_stream(spark, source, TRANSACTIONS, max_files_per_trigger).dropDuplicates(["TransactionID"])
    run_to_end(rows, books.book, f"{work}/checkpoint")
    books.close_all()
    return books.result()
