"""Fixed schemas of the input tables and of the request record.

Every read uses one of these, so a scan never needs a schema-inference pass and a
file with a different layout fails loudly instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("TransactionDT", T.LongType()),
        T.StructField("TransactionAmt", T.DoubleType()),
        T.StructField("ProductCD", T.StringType()),
        T.StructField("card1", T.LongType()),
        T.StructField("card4", T.StringType()),
        T.StructField("card6", T.StringType()),
        T.StructField("addr1", T.LongType()),
        T.StructField("addr2", T.LongType()),
        T.StructField("dist1", T.DoubleType()),
        T.StructField("P_emaildomain", T.StringType()),
        T.StructField("R_emaildomain", T.StringType()),
    ]
)

# Columns a transactions file must carry for the training and reporting jobs.
TRANSACTIONS_REQUIRED = [
    "TransactionID",
    "TransactionDT",
    "isFraud",
    "TransactionAmt",
    "ProductCD",
    "card1",
    "card4",
    "card6",
    "P_emaildomain",
    "R_emaildomain",
]

IDENTITY = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("id_01", T.DoubleType()),
        T.StructField("id_30", T.StringType()),
        T.StructField("id_31", T.StringType()),
        T.StructField("DeviceType", T.StringType()),
        T.StructField("DeviceInfo", T.StringType()),
    ]
)

IDENTITY_REQUIRED = ["TransactionID", "DeviceType", "DeviceInfo"]

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("fraud_score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# The nine fields of a normalized score request, in their stored order.
REQUEST_FIELDS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("product_cd", T.StringType()),
        T.StructField("card1", T.LongType()),
        T.StructField("card4", T.StringType()),
        T.StructField("card6", T.StringType()),
        T.StructField("p_emaildomain", T.StringType()),
        T.StructField("r_emaildomain", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "identity": IDENTITY,
    "score_requests": SCORE_REQUESTS,
    "model_scores": MODEL_SCORES,
}

# Columns without which a stored table is refused.
REQUIRED_COLUMNS = {
    "transactions": TRANSACTIONS_REQUIRED,
    "identity": IDENTITY_REQUIRED,
    "score_requests": ["request_id", "received_at", "body"],
    "model_scores": ["TransactionID", "model_name", "fraud_score"],
}
