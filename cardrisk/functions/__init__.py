"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from cardrisk.functions.columns import (
    amount_bucket,
    device_key,
    flag,
    float_text,
    hour_bucket,
    label_or_missing,
    norm_text,
    pct_half_up,
    round_half_up,
    safe_ratio,
)

__all__ = [
    "amount_bucket",
    "device_key",
    "flag",
    "float_text",
    "hour_bucket",
    "label_or_missing",
    "norm_text",
    "pct_half_up",
    "round_half_up",
    "safe_ratio",
]
