"""The text operators applied to the stored tables, each with its production parameters.

Every query is `f(spark, data_dir) -> DataFrame` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import decontamination, divergence, hidden_markov, mixing, packing, page_text, quality, sharding
from cardrisk.llm import simhash, whitening
from cardrisk.llm import personal_data as pii
from cardrisk.llm.common import read_table, running_total, text_of

SHARDS = 8


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the rules' verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.judge_documents(docs)
    too_short = F.col("n_words") < 20
    repetitive = 100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *counts,
        (too_short | repetitive).alias("base_failed"),
        (F.col("kept") & ~too_short & ~repetitive).alias("kept"),
        "failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of linked documents for every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = text_of("text")
    size = F.octet_length(text).cast("long") + 1
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
                       lines.alias("lines"), (size - 1 - F.length(text)).alias("accents"), F.xxhash64(text).alias("group"))
    dimensions = [F.col("size"), F.col("lines"), F.col("accents")]
    placed = sharding.shard_documents(rows, F.col("size"), dimensions, F.col("group"), SHARDS)
    numbered = running_total(placed.withColumn("one", F.lit(1)), "shard", ["doc_id", "group"], "one", "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix of the sources that favours the small ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    text = text_of("text")
    rows = docs.select("doc_id", "source", F.octet_length(text).cast("long").alias("bytes"))
    size = F.col("bytes") + 1
    weights = mixing.smoothed_weights(rows, size)
    return mixing.mix_sources(rows, weights, size, ["doc_id", "bytes"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs)
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = hidden_markov.score_documents(docs, held_out)
    return scored.withColumnRenamed("unigram_score", "base_score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)
    counts = {f"n_{kind}": n for kind, n in pii.count_kinds(F.col("formats")).items()}
    return found.select(
        "doc_id",
        *[n.alias(name) for name, n in counts.items()],
        F.sha2(pii.spans_text(F.col("formats")), 256).alias("base_sha256"),
        pii.spans_text(F.concat("formats", "found")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = page_text.extract_pages(pages).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's use of words lies from the other sources of its language."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents").select("text", "lang", "source"))


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the stored test items, and how much of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("test_words", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("test_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("test_items", ","), 256).alias("items_sha256"),
        (F.size("test_items") > 0).alias("contaminated"),
        F.col("test_spans").alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings as uncorrelated components of unit variance, one row each."""
    rows = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return rows.select("vec_id", "vectors", "deviation", "identity_error", component).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.col("vectors").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "value.whitened",
        "value.explained",
        "identity_error",
    )
