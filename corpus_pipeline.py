"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before kept and, but for the last, returns
the columns of `documents`. `run` writes each result as Parquet in the shared checkpoint
folder and reads it again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import mixing, packing, personal_data, quality, simhash
from cardrisk.llm.common import checkpoint_folder, read_table, remove_folder

# Documents of the mix that are packed together.
STRETCH_ROWS = 1024


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.judge_documents(docs, lang="lang").where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return personal_data.redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the documents into an order that interleaves their sources by target weight."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    weights = mixing.smoothed_weights(docs, size)
    mixed = mixing.mix_sources(docs, weights, size, ["doc_id", "text"])
    return mixed.orderBy("mix_slot", "mix_offset").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill training sequences from short stretches of the mix, which keeps its order.

    A stretch is a run of `STRETCH_ROWS` rows in one file; files count by their number.
    """
    file_number = F.coalesce(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    run = F.least(F.floor(row / STRETCH_ROWS), F.lit((1 << 16) - 1))
    return packing.pack_documents(docs, stretch=F.shiftleft(file_number, 16) + run)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the pieces of the packed sequences."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
