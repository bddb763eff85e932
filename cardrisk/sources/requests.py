"""Score requests: parse raw JSON bodies, validate, normalize, fingerprint.

Bodies are parsed with Spark's variant type (`try_parse_json`), so the JSON type
of every field is known without a Python parser: a number and numeric text are
told apart, a JSON null from an absent key, a truncated body from an object.

Every numeric field takes a JSON number or text that is a number as a whole, surrounding
blanks aside. Rules (reasons, in this order): malformed_json (not a JSON object; no other
reason is given), missing_transaction_amount, invalid_transaction_amount (no finite number,
or negative), missing_product_cd (absent, null or blank), missing_card1 (absent, null or no
whole number), invalid_threshold (present, not null and no number in [0, 1]). Extra keys are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import norm_text
from cardrisk.sources.schemas import REQUEST_FIELDS

REQUEST_FIELD_NAMES = [f.name for f in REQUEST_FIELDS.fields]
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TEXT_FIELDS = ["card4", "card6", "p_emaildomain", "r_emaildomain"]


def _kind(v: Column, key: str) -> Column:
    """JSON type name of a key: 'VOID' for null, null when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _is_number(kind: Column) -> Column:
    return kind.rlike("^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)")


def _number_text(v: Column, key: str, kind: Column) -> Column:
    """The digits of a number, or of text that is one as a whole; null for anything else."""
    text = F.trim(F.try_variant_get(v, f"$.{key}", "string"))
    return F.when(_is_number(kind) | ((kind == "STRING") & text.rlike(NUMERIC_TEXT)), text)


def _numeric(v: Column, key: str, kind: Column) -> Column:
    """A finite number as double; null otherwise."""
    number = F.when(_is_number(kind), F.try_variant_get(v, f"$.{key}", "double"))
    parsed = F.coalesce(number, _number_text(v, key, kind).try_cast("double"))
    return F.when(F.abs(parsed) < float("inf"), parsed)


def _integer(v: Column, key: str, kind: Column) -> Column:
    """A whole number as bigint with all its digits (7.0 counts as one); null otherwise."""
    exact = _number_text(v, key, kind).try_cast("decimal(38,18)")
    number = _numeric(v, key, kind)
    # Doubles hold whole numbers exactly below 2^53; decimals also hold those beyond.
    whole = F.when((number == F.floor(number)) & (F.abs(number) < float(1 << 53)), number.try_cast("bigint"))
    return F.coalesce(F.when(exact == F.floor(exact), exact.try_cast("bigint")), F.when(exact.isNull(), whole))


def _text(v: Column, key: str, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def validate_requests(raw: DataFrame) -> DataFrame:
    """One row per request: is_valid, reasons and the normalized fields (null if rejected).

    Three projections: parse each body once into a variant; read every field's JSON
    type and value once; derive reasons and normalized values from those columns.
    """
    v = F.col("__v")
    # Inside brackets, text after the object makes the whole body unreadable or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = raw.select("request_id", "received_at", listed.alias("__list"))
    only = F.try_variant_get("__list", "$[1]", "variant").isNull()
    parsed = parsed.select(
        "request_id", "received_at", F.when(only, F.try_variant_get("__list", "$[0]", "variant")).alias("__v")
    )
    kinds = parsed.select(
        "request_id",
        "received_at",
        "__v",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("__object"),
        *[_kind(v, k).alias(f"__k_{k}") for k in ["transaction_id", "transaction_amount", "product_cd", "card1", "threshold", *TEXT_FIELDS]],
    )

    def k(name: str) -> Column:
        return F.col(f"__k_{name}")

    fields = kinds.select(
        "request_id",
        "received_at",
        "__object",
        k("transaction_amount").alias("__amount_kind"),
        k("threshold").alias("__threshold_kind"),
        _integer(v, "transaction_id", k("transaction_id")).alias("transaction_id"),
        _numeric(v, "transaction_amount", k("transaction_amount")).alias("transaction_amount"),
        _text(v, "product_cd", k("product_cd")).alias("__product"),
        _integer(v, "card1", k("card1")).alias("card1"),
        _numeric(v, "threshold", k("threshold")).alias("threshold"),
        *[_text(v, name, k(name)).alias(f"__t_{name}") for name in TEXT_FIELDS],
    )
    amount, threshold = F.col("transaction_amount"), F.col("threshold")
    amount_missing = F.col("__amount_kind").isNull() | (F.col("__amount_kind") == "VOID")
    t_present = F.col("__threshold_kind").isNotNull() & (F.col("__threshold_kind") != "VOID")
    checks = [
        ("missing_transaction_amount", amount_missing),
        ("invalid_transaction_amount", ~amount_missing & (amount.isNull() | (amount < 0))),
        ("missing_product_cd", norm_text("__product").isNull()),
        ("missing_card1", F.col("card1").isNull()),
        ("invalid_threshold", t_present & (threshold.isNull() | (threshold < 0) | (threshold > 1))),
    ]
    reasons = F.when(~F.col("__object"), F.array(F.lit("malformed_json"))).otherwise(
        F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]), lambda x: x.isNotNull())
    )
    checked = fields.select(
        "request_id",
        "received_at",
        reasons.alias("reasons"),
        "transaction_id",
        "transaction_amount",
        norm_text("__product", upper=True).alias("product_cd"),
        "card1",
        *[norm_text(f"__t_{name}").alias(name) for name in TEXT_FIELDS],
        "threshold",
    )
    valid = F.size("reasons") == 0
    return checked.select(
        "request_id",
        "received_at",
        valid.alias("is_valid"),
        "reasons",
        *[F.when(valid, F.col(c)).alias(c) for c in REQUEST_FIELD_NAMES],
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.filter("is_valid").drop("is_valid", "reasons")


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Quarantine rows: the request and why it was rejected."""
    return validated.filter(~F.col("is_valid")).select("request_id", "received_at", "reasons")


def _canonical_number(c: Column) -> Column:
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def request_payload(prefix: str = "") -> Column:
    """JSON text of the nine normalized fields, keys sorted, nulls written."""
    cols = {name: F.col(f"{prefix}{name}") for name in REQUEST_FIELD_NAMES}
    for name in ["transaction_amount", "threshold"]:
        cols[name] = _canonical_number(cols[name])
    return F.to_json(
        F.struct(*[cols[name].alias(name) for name in sorted(REQUEST_FIELD_NAMES)]),
        {"ignoreNullFields": "false"},
    )


def fingerprint() -> Column:
    """SHA-256 of the canonical request payload: equal exactly for identical contents."""
    return F.sha2(request_payload(), 256)


def dedup_requests(valid: DataFrame) -> DataFrame:
    """One row per distinct normalized content, with the first request and arrival span."""
    first = F.min_by(F.col("request_id"), F.struct("received_at", "request_id"))
    return (
        valid.withColumn("fingerprint", fingerprint())
        .groupBy("fingerprint")
        .agg(
            first.alias("first_request_id"),
            F.count(F.lit(1)).alias("request_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("first_request_id", "fingerprint", "request_count", "first_received_at", "last_received_at")
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Request payload files (one JSON object per file) as raw request rows.

    request_id is a hash of the file path, received_at the file's modification time,
    client 'file' and body the whole file text, so files go through the same
    validation as stored requests.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("request_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit("file").alias("client"),
        F.col("value").alias("body"),
    )
