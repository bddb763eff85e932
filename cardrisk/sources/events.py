"""Append-only score event table (Parquet, partitioned by event date).

Appends are idempotent. Each appended batch of events has a key; a "started"
marker (holding the day the first attempt began) is written before appending and a
"published" marker after. Rerunning a published batch writes nothing; a batch with
no earlier attempt appends directly; a batch whose earlier attempt stopped midway
appends only events whose id is not yet stored, checking only the event dates since
that attempt began (partition pruning on event_date). Markers live in `_batches/`
inside the table folder, which table readers ignore. Without a key, the check runs
against the whole table. The table is created with its fixed schema when absent, and
rows with a null in a required column are refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.session import run_key
from cardrisk.sources.sinks import exists, finished_attempt, write_table_once

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("fraud_score", T.DoubleType(), False),
        T.StructField("threshold_used", T.DoubleType(), False),
        T.StructField("risk_label", T.StringType(), False),
        T.StructField("needs_manual_review", T.BooleanType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("runtime_mode", T.StringType(), False),
        T.StructField("request_payload", T.StringType(), False),
        T.StructField("score_payload", T.StringType(), False),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
REQUIRED = [f.name for f in EVENT_SCHEMA.fields if not f.nullable]
STORED_SCHEMA = T.StructType(
    [*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType(), True)]
)


def ensure_event_table(spark: SparkSession, path: str) -> None:
    """Create the (empty) event table with its fixed schema if it does not exist."""
    if not exists(spark, path):
        spark.createDataFrame([], STORED_SCHEMA).write.mode("append").partitionBy(
            "event_date"
        ).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def check_required(events: DataFrame) -> None:
    bad = events.filter(F.greatest(*[F.col(c).isNull() for c in REQUIRED])).limit(1).count()
    if bad:
        raise ValueError(f"score events with a null required column ({', '.join(REQUIRED)})")


def _append_new(events: DataFrame, path: str) -> int:
    new = events.dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("created_at"))
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").partitionBy("event_date").parquet(path)
        return n
    finally:
        new.unpersist()


def append_events(
    spark: SparkSession,
    events: DataFrame,
    path: str,
    batch_key: str | None = None,
    new_requests: bool = True,
) -> int:
    """Append the events not yet in the table; returns how many were written.

    `new_requests` says that no other batch holds any of these requests, as in a stream.
    Otherwise, as when a table of requests is scored again after it has grown, every event
    is looked up in the table.
    """
    ensure_event_table(spark, path)
    events = events.select(*EVENT_COLUMNS)
    check_required(events)
    stored = read_events(spark, path)
    if batch_key is None:
        return _append_new(events.join(stored.select("event_id"), "event_id", "left_anti"), path)
    marks = f"{path.rstrip('/')}/_batches/{run_key(batch_key)}"
    if finished_attempt(spark, f"{marks}/published"):
        return 0
    started = finished_attempt(spark, f"{marks}/started")
    if started is None:
        write_table_once(
            spark, spark.range(1).select(F.current_date().alias("since")), f"{marks}/started"
        )
    elif new_requests:
        since = spark.read.parquet(started).first()["since"]
        stored = stored.filter(F.col("event_date") >= F.lit(since))
    fresh = started is None and new_requests
    todo = events if fresh else events.join(stored.select("event_id"), "event_id", "left_anti")
    n = _append_new(todo, path)
    write_table_once(spark, spark.range(1).select(F.lit(n).alias("appended")), f"{marks}/published")
    return n
