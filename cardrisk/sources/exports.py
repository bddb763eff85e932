"""CSV exports of small summary tables for BI tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources.sinks import finished_attempt


def write_csv_once(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write a summary table as one CSV file with a header, once per `base`.

    Only for results whose size is bounded by the report (segments, top-n, metrics):
    they are gathered into one file so BI tools can load them directly.
    """
    done = finished_attempt(spark, base)
    if done is None:
        done = f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex}"
        df.coalesce(1).write.mode("errorifexists").option("header", True).csv(done)
    return done
