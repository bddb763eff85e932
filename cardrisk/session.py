"""Session settings and the shared working folder for written tables.

Jobs that persist tables (ingested data, model bundles, score events, streaming
checkpoints) write under the cluster's shared checkpoint folder, read from
`spark.checkpoint.dir`; only when that is unset does the warehouse folder serve.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast of small
# sides, skew-join splitting, partition coalescing) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot card's join also where a grouping by card follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every seen TransactionID: keep that state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app_name: str = "cardrisk"
) -> SparkSession:
    """A local session with the recommended settings (for tests and the command line)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/cardrisk"


def run_key(*parts: object) -> str:
    """Stable short key of a job's inputs and parameters (reruns reuse the same folder)."""
    return hashlib.sha256("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]


def work_path(spark: SparkSession, job: str, *key_parts: object) -> str:
    """Folder of a job's written output, keyed by its inputs, parameters and library version."""
    from cardrisk import __version__

    return f"{work_root(spark)}/{job}/{run_key(__version__, *key_parts)}"


def lasting_path(spark: SparkSession, table: str, *key_parts: object) -> str:
    """Folder of a table that later runs continue, those of later releases included."""
    return f"{work_root(spark)}/{table}/{run_key(*key_parts)}"
