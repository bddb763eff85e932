"""Score requests load by load into one event table that every run continues.

An event belongs to a request and its content, not to a run: its id is derived from both.
What still has to be scored is found by looking ids up in the table, so a run that was cut
short, a run over days already loaded and a request that arrives late all end with exactly
one event per request, and no stored event is ever written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.models import Bundle
from cardrisk.operators.scoring import score_events, score_requests
from cardrisk.sources.events import append_events, ensure_event_table, read_events
from cardrisk.sources.requests import request_payload, valid_requests

DAY = 86_400


def load_event_id(prefix: str = "") -> Column:
    """The id of a request's only event in a load table."""
    return F.sha2(F.concat_ws("|", F.col("request_id").cast("string"), request_payload(prefix)), 256)


def received_day() -> Column:
    """UTC day of arrival, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / DAY).cast("int"))


def load_requests(
    spark: SparkSession, validated: DataFrame, bundle: Bundle, events_path: str, days_per_load: int = 7
) -> int:
    """Append an event for every valid request that has none; returns how many were written.

    Requests go in runs of `days_per_load` days, oldest first, and each run is stored
    before the next one starts. Only runs that still miss events are scored.
    """
    if days_per_load < 1:
        raise ValueError(f"days_per_load must be at least 1, not {days_per_load}")
    ensure_event_table(spark, events_path)
    run = F.floor(F.unix_date(received_day()) / days_per_load)
    requests = valid_requests(validated).withColumns({"event_id": load_event_id(), "run": run})

    def missing() -> DataFrame:
        stored = read_events(spark, events_path).select("event_id")
        return requests.join(stored, "event_id", "left_anti")

    # At most one row per run of days.
    runs = [r["run"] for r in missing().select("run").distinct().orderBy("run").collect()]
    written = 0
    for number in runs:
        due = missing().where(F.col("run") == number).drop("event_id", "run")
        events = score_events(score_requests(due, bundle), "load", load_event_id("req_")).persist()
        written += append_events(spark, events, events_path)
        events.unpersist()
    return written


def reconcile_days(validated: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day of arrival: requests received and rejected, their events and reviews."""
    requests = validated.select(
        received_day().alias("received_day"),
        "is_valid",
        F.when(F.col("is_valid"), load_event_id()).alias("event_id"),
    )
    found = requests.join(events.select("event_id", "needs_manual_review"), "event_id", "left")
    return found.groupBy("received_day").agg(
        F.count("*").alias("received_count"),
        F.count_if(~F.col("is_valid")).alias("rejected_count"),
        F.count("needs_manual_review").alias("event_count"),
        F.count_if("needs_manual_review").alias("review_count"),
    )
