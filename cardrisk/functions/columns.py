"""Column expressions used across the library.

Everything here is a plain Spark SQL expression, so it stays inside whole-stage
code generation. Three rules hold throughout:

* Percentages of counts are rounded half up in exact integer arithmetic, so the
  result never depends on floating-point representation.
* Text categories are compared after normalization: surrounding blanks removed,
  one case, empty text treated as missing.
* A flag is always 0 or 1, never null: a comparison against a null input counts
  as "does not fire".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_up(numer: ColumnOrName, denom: ColumnOrName, digits: int = 2) -> Column:
    """100 * numer / denom rounded half up to `digits` decimals; null when denom is 0.

    Computed as floor((2 * 10^(digits+2) * numer + denom) / (2 * denom)) on longs, then
    scaled back, so ties always go up and no binary fraction leaks into the result.
    """
    n = _col(denom).cast("long")
    f = _col(numer).cast("long")
    top = f * F.lit(2 * 10 ** (digits + 2)) + n
    bottom = n * F.lit(2)
    units = (top - F.pmod(top, bottom)) / bottom
    return F.when(n > 0, units / F.lit(float(10**digits)))


def round_half_up(c: ColumnOrName, digits: int = 2) -> Column:
    """Round a double half up on its shortest decimal form (Spark's ROUND)."""
    return F.round(_col(c), digits)


def safe_ratio(numer: ColumnOrName, denom: ColumnOrName, zero: float | None = 0.0) -> Column:
    """numer / denom as double, `zero` when the denominator is 0 or null."""
    d = _col(denom).cast("double")
    out = F.when(d != 0, _col(numer).cast("double") / d)
    return out if zero is None else out.otherwise(F.lit(zero))


def norm_text(c: ColumnOrName, upper: bool = False) -> Column:
    """Trim surrounding blanks and fold case; empty text becomes null."""
    t = F.trim(_col(c))
    t = F.upper(t) if upper else F.lower(t)
    return F.when(t != "", t)


def label_or_missing(c: ColumnOrName, upper: bool = False, missing: str = "missing") -> Column:
    """Normalized text with null or empty shown as the label 'missing'."""
    return F.coalesce(norm_text(c, upper), F.lit(missing))


def device_key(device_type: ColumnOrName, device_info: ColumnOrName) -> Column:
    """'type|info' of a device, each normalized, unknowns named explicitly."""
    return F.concat(
        F.coalesce(norm_text(device_type), F.lit("unknown_type")),
        F.lit("|"),
        F.coalesce(norm_text(device_info), F.lit("unknown_device")),
    )


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition counts as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def amount_bucket(amount: ColumnOrName) -> Column:
    """Amount band used by the segment reports."""
    a = _col(amount)
    return (
        F.when(a < 50, "lt_50")
        .when(a < 100, "50_100")
        .when(a < 500, "100_500")
        .when(a < 1000, "500_1000")
        .when(a >= 1000, "ge_1000")
    )


def hour_bucket(dt: ColumnOrName, seconds: int = 3600) -> Column:
    """floor(TransactionDT / seconds) as a long (relative hour by default)."""
    d = _col(dt).cast("long")
    return ((d - F.pmod(d, F.lit(seconds))) / F.lit(seconds)).cast("long")


def float_text(c: ColumnOrName) -> Column:
    """A double as the shortest decimal text that reads back to it (0.7, 0.885149, 1.0).

    Magnitudes below 1e-4 are written in exponent form (1.2e-05), as Python's repr does.
    """
    x = _col(c).cast("double")
    plain = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    e = F.floor(F.log10(F.abs(x)))
    mantissa = F.round(x / F.pow(F.lit(10.0), e), 12).try_cast("decimal(38,12)").cast("string")
    mantissa = F.regexp_replace(F.regexp_replace(mantissa, "0+$", ""), r"\.$", "")
    sci = F.concat(
        mantissa,
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(e).cast("long").cast("string"), 2, "0"),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("0.0"))
        .when(F.abs(x) < 1e-4, sci)
        .otherwise(plain)
    )
