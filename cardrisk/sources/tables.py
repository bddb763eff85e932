"""Readers for the four input tables and the one-row-per-key views over them.

Tables live as `<data_dir>/<name>.parquet`. Re-delivered rows are exact copies. The
first job that needs a table once per id writes it so, after checking that no required
column is absent; all later jobs read that stored table and shuffle nothing for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import work_path
from cardrisk.sources.ingest import MissingColumnsError
from cardrisk.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from cardrisk.sources.sinks import exists, finished_attempt, input_signature, stored_bytes, write_buckets_once


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (column pruning and filters reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def read_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "identity")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def unique_transactions(tx: DataFrame) -> DataFrame:
    """Transactions once per TransactionID (copies are identical, any one is kept)."""
    return tx.dropDuplicates(["TransactionID"])


def require_table_columns(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Fail, naming every required column that one of the stored tables lacks."""
    missing = []
    for name in names:
        stored = spark.read.parquet(table_path(data_dir, name)).columns
        missing += [f"{name}.{c}" for c in REQUIRED_COLUMNS[name] if c not in stored]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


# Stored bytes of transactions that one bucket holds: about a million rows, which one task
# sorts or joins in a few hundred megabytes of memory.
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 8
# Stored bytes of a table that one task sorts: some 300,000 rows.
TASK_BYTES = 4 << 20


def tasks_for(spark: SparkSession, data_dir: str, name: str) -> int:
    """Into how many tasks a table is dealt where each sorts its rows.

    Their number grows with the table, so the memory of one doesn't. Left to itself, Spark
    joins small partitions until there are only about as many tasks as cores.
    """
    needed = -(-stored_bytes(spark, table_path(data_dir, name)) // TASK_BYTES)
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def once_per_id(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table once per TransactionID, written once per input in buckets of that id.

    All tables get as many buckets as the transactions need, so that they join without a shuffle.
    """
    path, transactions_path = table_path(data_dir, name), table_path(data_dir, "transactions")
    size = stored_bytes(spark, transactions_path) if exists(spark, transactions_path) else 0
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    base = work_path(spark, f"once_per_id/{name}", input_signature(spark, [path]), buckets)
    if not finished_attempt(spark, base):
        require_table_columns(spark, data_dir, [name])
    dealt = read_table(spark, data_dir, name).repartition(buckets, "TransactionID")
    return write_buckets_once(spark, dealt.dropDuplicates(["TransactionID"]), base, "TransactionID", buckets)


def _columns(df: DataFrame, columns: list[str] | None) -> DataFrame:
    return df if columns is None else df.select(*dict.fromkeys(["TransactionID", *columns]))


def transactions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The transactions table once per TransactionID (optionally only some columns)."""
    return _columns(once_per_id(spark, data_dir, "transactions"), columns)


def identity(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The identity table once per TransactionID (optionally only some columns)."""
    return _columns(once_per_id(spark, data_dir, "identity"), columns)


# Columns the exploration screens preview, in display order.
CANDIDATE_COLUMNS = [
    "TransactionAmt",
    "ProductCD",
    "card1",
    "card4",
    "card6",
    "addr1",
    "addr2",
    "dist1",
    "P_emaildomain",
    "R_emaildomain",
    "TransactionDT",
    "isFraud",
]


def candidate_columns(df: DataFrame, candidates: list[str] | None = None) -> DataFrame:
    """Project the candidate columns that exist, in candidate order (column pruning)."""
    wanted = candidates or CANDIDATE_COLUMNS
    return df.select(*[c for c in wanted if c in df.columns])


def resolve_folder(spark: SparkSession, base: str, files: list[str]) -> str | None:
    """`<base>/raw` when it holds every file, else `base` when it does, else None."""
    for folder in (f"{base.rstrip('/')}/raw", base.rstrip("/")):
        if all(exists(spark, f"{folder}/{name}") for name in files):
            return folder
    return None


def resolve_dataset(spark: SparkSession, base: str, names: list[str] | None = None) -> str | None:
    """The folder, `<base>/raw` or `base`, that holds every stored table."""
    return resolve_folder(spark, base, [f"{name}.parquet" for name in names or ["transactions", "identity"]])
