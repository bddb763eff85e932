"""Features shared by training and scoring, the train/validation split, and rule studies.

One definition of every feature serves both training rows (transactions) and
score requests: text is normalized the same way on both paths, flags never null.
Card statistics used as features come from train rows only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions import flag, norm_text, pct_half_up
from cardrisk.operators.evaluate import precision_recall_f1
from cardrisk.operators.patterns import can_exceed, card_amount_stats
from cardrisk.operators.segments import fraud_indicator
from cardrisk.operators.sequence import with_previous

# High-risk email domains: purchaser list and recipient list.
DEFAULT_P_DOMAINS = ["outlook.com"]
DEFAULT_R_DOMAINS = ["outlook.com", "icloud.com", "gmail.com"]
# Domain list of the combined email rule in the rule study.
DEFAULT_RULE_DOMAINS = ["outlook.com", "icloud.com", "gmail.com"]

RULE_FLAGS = [
    "productcd_c_flag",
    "card4_discover_flag",
    "card6_credit_flag",
    "high_risk_p_email_flag",
    "high_risk_r_email_flag",
    "missing_r_email_flag",
]

# Feature order of the served model, then the two experimental features.
SERVING_FEATURES = [
    "feat_productcd_c_flag",
    "feat_high_risk_r_email_flag",
    "feat_card6_credit_flag",
    "feat_high_risk_p_email_flag",
    "feat_card4_discover_flag",
    "feat_missing_r_email_flag",
    "feat_amount_log1p",
    "feat_amount_gt_card1_avg_plus_3std",
]
COUNT_FEATURE = "feat_card1_txn_count_log1p"
FAST_REPEAT_FEATURE = "feat_card1_prev_txn_under_60s_flag"
ALL_FEATURES = [*SERVING_FEATURES, COUNT_FEATURE, FAST_REPEAT_FEATURE]


def _domains(values: list[str]) -> list[str]:
    return [v.strip().lower() for v in values]


def rule_flag_columns(
    product: Column,
    card4: Column,
    card6: Column,
    p_email: Column,
    r_email: Column,
    p_domains: list[str] = DEFAULT_P_DOMAINS,
    r_domains: list[str] = DEFAULT_R_DOMAINS,
) -> dict[str, Column]:
    """The six rule flags from already-normalized text columns (0/1, never null)."""
    return {
        "productcd_c_flag": flag(product == "C"),
        "card4_discover_flag": flag(card4 == "discover"),
        "card6_credit_flag": flag(card6 == "credit"),
        "high_risk_p_email_flag": flag(p_email.isin(_domains(p_domains))),
        "high_risk_r_email_flag": flag(r_email.isin(_domains(r_domains))),
        "missing_r_email_flag": r_email.isNull().cast("int"),
    }


def transaction_flags(
    p_domains: list[str] = DEFAULT_P_DOMAINS, r_domains: list[str] = DEFAULT_R_DOMAINS
) -> dict[str, Column]:
    """Rule flags of transaction rows (raw text normalized first)."""
    return rule_flag_columns(
        norm_text("ProductCD", upper=True),
        norm_text("card4"),
        norm_text("card6"),
        norm_text("P_emaildomain"),
        norm_text("R_emaildomain"),
        p_domains,
        r_domains,
    )


def rule_flags(
    tx: DataFrame,
    p_domains: list[str] = DEFAULT_P_DOMAINS,
    r_domains: list[str] = DEFAULT_R_DOMAINS,
) -> DataFrame:
    flags = transaction_flags(p_domains, r_domains)
    return tx.select("TransactionID", *[flags[f].alias(f) for f in RULE_FLAGS])


def with_amount_flag(
    tx: DataFrame,
    stats: DataFrame,
    k: float = 3.0,
    name: str = "amount_flag",
) -> DataFrame:
    """Flag rows above their card's mean + k deviations in `stats`, taken over the same rows.

    Cards unable to exceed that bound (too few rows, zero deviation) are dropped before
    the join.
    """
    stats = stats.filter(can_exceed("tx_count", k) & (F.col("std_amount") > 0))
    cand = stats.select(
        "card1", (F.col("avg_amount") + F.lit(k) * F.col("std_amount")).alias("__limit")
    )
    return tx.join(cand, "card1", "left").withColumn(
        name, flag(F.col("TransactionAmt") > F.col("__limit"))
    ).drop("__limit")


# ---- split --------------------------------------------------------------------------

SPLIT_HASH_BITS = 18


def stratified_split(
    tx: DataFrame,
    validation_share: float = 0.2,
    seed: int = 42,
    label: str = "isFraud",
    id_col: str = "TransactionID",
) -> DataFrame:
    """Seeded train/validation split keeping each class's share; adds column `split`.

    Every row gets a 64-bit hash of (id, seed); within each class the rows with the
    smallest hashes form the validation part, exactly round(share * class size) of
    them. The cut is found on a histogram of the hash's top bits (at most 2^18 rows
    per class), so only the rows of one bucket per class are ranked individually.
    The assignment depends only on ids, labels and the seed.
    """
    share = Fraction(validation_share).limit_denominator(10**6)
    a, b = share.numerator, share.denominator
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    df = tx.withColumns(
        {"__h": h, "__bkt": F.shiftrightunsigned(h, 64 - SPLIT_HASH_BITS)}
    )
    hist = df.groupBy(label, "__bkt").agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(label).orderBy("__bkt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumns(
        {"__n": F.sum("__c").over(Window.partitionBy(label)), "__cum": F.sum("__c").over(running)}
    )
    top = F.col("__n") * F.lit(2 * a) + F.lit(b)
    quota = ((top - F.pmod(top, F.lit(2 * b))) / F.lit(2 * b)).cast("long")
    cut = (
        hist.withColumn("__quota", quota)
        .filter((F.col("__cum") - F.col("__c") < F.col("__quota")) & (F.col("__cum") >= F.col("__quota")))
        .select(
            label,
            F.col("__bkt").alias("__cut"),
            (F.col("__quota") - (F.col("__cum") - F.col("__c"))).alias("__need"),
        )
    )
    # One row per class value: a bounded broadcast.
    assigned = df.join(F.broadcast(cut), label, "left")
    at_cut = F.col("__bkt") == F.col("__cut")
    rest = assigned.filter(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "__val", F.coalesce(F.col("__bkt") < F.col("__cut"), F.lit(False))
    )
    edge = assigned.filter(at_cut).withColumn(
        "__val",
        F.row_number().over(Window.partitionBy(label).orderBy("__h", id_col)) <= F.col("__need"),
    )
    out = rest.unionByName(edge)
    return out.withColumn(
        "split", F.when(F.col("__val"), "validation").otherwise("train")
    ).drop("__h", "__bkt", "__cut", "__need", "__val")


# ---- train-only statistics ----------------------------------------------------------

def train_rows(split_tx: DataFrame) -> DataFrame:
    return split_tx.filter(F.col("split") == "train")


def train_card_baseline(split_tx: DataFrame, k: float = 3.0) -> DataFrame:
    s = card_amount_stats(train_rows(split_tx))
    return s.select(
        "card1",
        "tx_count",
        "avg_amount",
        "std_amount",
        (F.col("avg_amount") + F.lit(k) * F.col("std_amount")).alias("threshold_amount"),
    )


def card_txn_count(split_tx: DataFrame) -> DataFrame:
    return (
        train_rows(split_tx)
        .groupBy("card1")
        .agg(F.count(F.lit(1)).alias("card1_txn_count"))
        .withColumn("card1_txn_count_log1p", F.log1p(F.col("card1_txn_count").cast("double")))
    )


def class_weights(split_tx: DataFrame) -> DataFrame:
    counts = train_rows(split_tx).groupBy("isFraud").agg(F.count(F.lit(1)).alias("row_count"))
    n = F.sum("row_count").over(Window.partitionBy())
    return counts.select("isFraud", "row_count", (n / (F.lit(2.0) * F.col("row_count"))).alias("weight"))


def _flagged(split_tx: DataFrame, p_domains: list[str], r_domains: list[str], *others: str) -> DataFrame:
    """The rows with their rule flags in place of the texts, which are longer to move about."""
    flags = transaction_flags(p_domains, r_domains)
    return split_tx.select(
        "TransactionID", "split", "isFraud", "card1", "TransactionAmt", *others,
        *[flags[name].alias(f"feat_{name}") for name in RULE_FLAGS],
    )


def _with_card_features(flagged: DataFrame, stats: DataFrame, k: float, *others: str) -> DataFrame:
    limit = F.col("avg_amount") + F.lit(k) * F.col("std_amount")
    limits = stats.select("card1", F.col("tx_count").alias("__train_count"), limit.alias("__limit"))
    feats = {
        "feat_amount_log1p": F.log1p(F.col("TransactionAmt")),
        "feat_amount_gt_card1_avg_plus_3std": flag(F.col("TransactionAmt") > F.col("__limit")),
        COUNT_FEATURE: F.log1p(F.coalesce(F.col("__train_count"), F.lit(0)).cast("double")),
    }
    return flagged.join(limits, "card1", "left").select(
        "TransactionID",
        "split",
        "isFraud",
        *[feats.get(f, F.col(f)).cast("double").alias(f) for f in [*SERVING_FEATURES, COUNT_FEATURE, *others]],
    )


def serving_frame(
    split_tx: DataFrame,
    stats: DataFrame,
    p_domains: list[str] = DEFAULT_P_DOMAINS,
    r_domains: list[str] = DEFAULT_R_DOMAINS,
    k: float = 3.0,
) -> DataFrame:
    """One row per transaction: split, label, the served model's features and the card count.

    `stats` are the `card_amount_stats` of the train rows; flags are 0/1 doubles.
    """
    return _with_card_features(_flagged(split_tx, p_domains, r_domains), stats, k)


def feature_frame(
    split_tx: DataFrame,
    stats: DataFrame,
    p_domains: list[str] = DEFAULT_P_DOMAINS,
    r_domains: list[str] = DEFAULT_R_DOMAINS,
    fast_seconds: int = 60,
    k: float = 3.0,
    partitions: int | None = None,
) -> DataFrame:
    """The serving frame with the fast-repeat flag: ten features per transaction.

    The flag looks at the previous row of the same card within the same split. Rows carry
    their other flags through that look-up, so they need not be joined to its result.
    """
    seq = with_previous(
        _flagged(split_tx, p_domains, r_domains, "TransactionDT"),
        ["split", "card1"],
        ["TransactionDT"],
        partitions=partitions,
    )
    gap = F.col("TransactionDT") - F.col("prev_TransactionDT")
    fast = flag(F.col("has_prev") & (gap < fast_seconds))
    return _with_card_features(seq.withColumn(FAST_REPEAT_FEATURE, fast), stats, k, FAST_REPEAT_FEATURE)


# ---- rule studies -------------------------------------------------------------------

def candidate_features(tx: DataFrame, stats: DataFrame, k: float = 3.0) -> DataFrame:
    """Six rule flags, log amount and the all-rows amount flag per transaction."""
    flags = transaction_flags()
    return with_amount_flag(tx, stats, k, "feat_amount_gt_card1_avg_plus_3std").select(
        "TransactionID",
        "isFraud",
        *[flags[f].alias(f"feat_{f}") for f in RULE_FLAGS],
        F.log1p(F.col("TransactionAmt")).alias("feat_amount_log1p"),
        "feat_amount_gt_card1_avg_plus_3std",
    )


def feature_class_means(tx: DataFrame, stats: DataFrame, k: float = 3.0) -> DataFrame:
    feats = candidate_features(tx, stats, k)
    names = [c for c in feats.columns if c.startswith("feat_")]
    aggs = []
    for i, f in enumerate(names):
        aggs += [
            F.avg(F.when(F.col("isFraud") == 0, F.col(f).cast("double"))).alias(f"n{i}"),
            F.avg(F.when(F.col("isFraud") == 1, F.col(f).cast("double"))).alias(f"f{i}"),
        ]
    wide = feats.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"n{i}").alias("mean_non_fraud"),
                    F.col(f"f{i}").alias("mean_fraud"),
                )
                for i, f in enumerate(names)
            ]
        )
    )
    return wide.select(rows.alias("r")).select(
        "r.feature",
        "r.mean_non_fraud",
        "r.mean_fraud",
        (F.col("r.mean_fraud") - F.col("r.mean_non_fraud")).alias("difference"),
    )


RULE_NAMES = [
    "productcd_c_flag",
    "card4_discover_flag",
    "card6_credit_flag",
    "high_risk_email_flag",
    "amount_deviation_flag",
]


def rule_hits(
    tx: DataFrame, stats: DataFrame, domains: list[str] = DEFAULT_RULE_DOMAINS, k: float = 3.0
) -> DataFrame:
    """Hits, fraud among hits and share of all fraud caught, per candidate rule."""
    d = _domains(domains)
    rules = {
        "productcd_c_flag": flag(norm_text("ProductCD", upper=True) == "C"),
        "card4_discover_flag": flag(norm_text("card4") == "discover"),
        "card6_credit_flag": flag(norm_text("card6") == "credit"),
        "high_risk_email_flag": flag(
            norm_text("P_emaildomain").isin(d) | norm_text("R_emaildomain").isin(d)
        ),
        "amount_deviation_flag": F.col("amount_deviation_flag"),
    }
    hits = with_amount_flag(tx, stats, k, "amount_deviation_flag")
    fraud = fraud_indicator()
    aggs = [F.sum(fraud).alias("__fraud")]
    for i, r in enumerate(RULE_NAMES):
        aggs += [
            F.sum(rules[r]).alias(f"h{i}"),
            F.sum(rules[r] * fraud).alias(f"hf{i}"),
        ]
    wide = hits.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("rule_name"),
                    F.col(f"h{i}").alias("hit_count"),
                    F.col(f"hf{i}").alias("hit_fraud_count"),
                )
                for i, r in enumerate(RULE_NAMES)
            ]
        )
    )
    return wide.select("__fraud", rows.alias("r")).select(
        "r.rule_name",
        F.coalesce(F.col("r.hit_count"), F.lit(0)).cast("long").alias("hit_count"),
        F.coalesce(F.col("r.hit_fraud_count"), F.lit(0)).cast("long").alias("hit_fraud_count"),
        pct_half_up("r.hit_fraud_count", "r.hit_count").alias("hit_fraud_rate_pct"),
        pct_half_up("r.hit_fraud_count", "__fraud").alias("fraud_caught_pct"),
    )


def rule_score_evaluation(
    tx: DataFrame, stats: DataFrame, thresholds: list[float] = (0.3, 0.5, 0.7), k: float = 3.0
) -> DataFrame:
    """Share of seven binary signals as a score, evaluated like a model score.

    The score takes at most eight values, so rows are counted once per value (one
    pass over the transactions); threshold counts and the tie-aware ROC AUC are
    derived from that table of at most eight rows.
    """
    feats = candidate_features(tx, stats, k)
    signals = [c for c in feats.columns if c.startswith("feat_") and c != "feat_amount_log1p"]
    label = F.col("isFraud")
    by_score = feats.groupBy(sum(F.col(c) for c in signals).alias("units")).agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label != 1).alias("neg")
    )
    # At most len(signals) + 1 rows: a window over all of them is bounded.
    below = Window.orderBy("units").rowsBetween(Window.unboundedPreceding, -1)
    by_score = by_score.withColumns(
        {
            "score": F.col("units") / F.lit(float(len(signals))),
            "below": F.coalesce(F.sum("neg").over(below), F.lit(0)),
        }
    )
    aggs = [
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") * 0.5)).alias("U"),
    ]
    for i, t in enumerate(thresholds):
        hit = F.col("score") >= F.lit(float(t))
        aggs += [
            F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias(f"tp{i}"),
            F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias(f"fp{i}"),
        ]
    wide = by_score.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"tp{i}").alias("tp"),
                    F.col(f"fp{i}").alias("fp"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    p, n = F.col("P"), F.col("N")
    counts = wide.select(
        rows.alias("r"),
        F.when((p > 0) & (n > 0), F.col("U") / (p.cast("double") * n.cast("double"))).alias("roc_auc"),
        "P",
        "N",
    ).select(
        "r.threshold",
        F.col("r.tp").cast("long").alias("tp"),
        F.col("r.fp").cast("long").alias("fp"),
        (F.col("P") - F.col("r.tp")).cast("long").alias("fn"),
        (F.col("N") - F.col("r.fp")).cast("long").alias("tn"),
        "roc_auc",
    )
    return counts.withColumns(precision_recall_f1()).select(
        "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "roc_auc"
    )


# The five candidate rules: name, the signal it checks, and how the scoring uses it.
RULE_DESCRIPTIONS = [
    ("productcd_c_flag", "the payment is for product segment C", "model feature and active signal"),
    ("card4_discover_flag", "the card runs on the discover network", "model feature and active signal"),
    ("card6_credit_flag", "the card is a credit card", "model feature and active signal"),
    ("high_risk_email_flag", "purchaser or recipient mails from a listed domain", "two model features, one per side"),
    ("amount_deviation_flag", "the amount lies far above what the card usually pays", "model feature from the card's baseline"),
]


def rule_catalog(
    spark: SparkSession,
    tx: DataFrame,
    stats: DataFrame,
    domains: list[str] = DEFAULT_RULE_DOMAINS,
    k: float = 3.0,
) -> DataFrame:
    """The candidate rules with their signal, measured evidence and intended use.

    Evidence is the fraud rate among the rows each rule flags, measured on `tx`.
    """
    descriptions = spark.createDataFrame(RULE_DESCRIPTIONS, "rule_name string, signal string, usage string")
    hits = rule_hits(tx, stats, domains, k)
    evidence = F.coalesce(
        F.concat(F.lit("fraud_rate_pct = "), F.format_number("hit_fraud_rate_pct", 2), F.lit("%")),
        F.lit("no flagged transactions"),
    )
    return F.broadcast(descriptions).join(hits, "rule_name", "left").select(
        "rule_name", "signal", evidence.alias("evidence"), "usage", "hit_count", "hit_fraud_rate_pct"
    )
