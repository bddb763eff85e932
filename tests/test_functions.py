"""Column helpers on hand-made rows, including nulls, ties and blanks."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardrisk.functions import (
    amount_bucket,
    device_key,
    flag,
    float_text,
    hour_bucket,
    label_or_missing,
    norm_text,
    pct_half_up,
)


def test_pct_half_up_rounds_ties_up_and_handles_zero(spark):
    rows = [(1, 8), (1, 3), (2, 3), (1, 200000), (0, 5), (5, 0), (1, 16)]
    df = spark.createDataFrame(rows, "f long, n long")
    got = [r[0] for r in df.select(pct_half_up("f", "n", 2)).collect()]
    # 12.5, 33.333.., 66.666.., 0.0005 -> 0.0, 0, undefined, 6.25
    assert got == [12.5, 33.33, 66.67, 0.0, 0.0, None, 6.25]
    got4 = [r[0] for r in df.select(pct_half_up("f", "n", 4)).collect()]
    assert got4[0] == 12.5 and got4[1] == 33.3333 and got4[3] == 0.0005


def test_norm_text_and_labels(spark):
    df = spark.createDataFrame([(" Visa ",), ("",), ("   ",), (None,), ("ÉCOLE.example",)], "s string")
    got = [tuple(r) for r in df.select(norm_text("s"), norm_text("s", upper=True), label_or_missing("s")).collect()]
    assert got[0] == ("visa", "VISA", "visa")
    assert got[1] == (None, None, "missing")
    assert got[2] == (None, None, "missing")
    assert got[3] == (None, None, "missing")
    assert got[4][0] == "école.example"


def test_device_key_unknowns(spark):
    df = spark.createDataFrame([(None, None), (" Mobile", "  "), ("desktop", "Windows ")], "t string, i string")
    got = [r[0] for r in df.select(device_key("t", "i")).collect()]
    assert got == ["unknown_type|unknown_device", "mobile|unknown_device", "desktop|windows"]


def test_flag_never_null(spark):
    df = spark.createDataFrame([(None,), ("C",), ("W",)], "p string")
    assert [r[0] for r in df.select(flag(F.col("p") == "C")).collect()] == [0, 1, 0]


def test_amount_bucket_edges(spark):
    df = spark.createDataFrame([(0.0,), (49.999,), (50.0,), (100.0,), (499.99,), (500.0,), (1000.0,)], "a double")
    got = [r[0] for r in df.select(amount_bucket("a")).collect()]
    assert got == ["lt_50", "lt_50", "50_100", "100_500", "100_500", "500_1000", "ge_1000"]


def test_hour_bucket(spark):
    df = spark.createDataFrame([(0,), (3599,), (3600,), (86399,)], "d long")
    assert [r[0] for r in df.select(hour_bucket("d")).collect()] == [0, 0, 1, 23]


def test_float_text_matches_python_repr(spark):
    values = [0.7, 0.885149, 1.0, 0.0, 0.5, 0.123456, 0.000512, 0.00001, 0.000012, 0.61, 1e-06]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text("x")).collect()]
    assert got == [repr(v) for v in values]


def test_pct_half_up_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(5)
    pairs = [(rng.randint(0, n), n) for n in (rng.randint(1, 10**7) for _ in range(2000))]
    pairs += [(1, 8), (1, 16), (5, 40000), (1, 200000), (3, 3)]  # exact ties at 2 and 4 decimals
    df = spark.createDataFrame(pairs, "f long, n long")
    got = df.select("f", "n", pct_half_up("f", "n", 2).alias("p2"), pct_half_up("f", "n", 4).alias("p4")).collect()
    for r in got:
        for digits, value in ((2, r.p2), (4, r.p4)):
            scaled = Fraction(100 * r.f, r.n) * 10**digits
            expected = (scaled + Fraction(1, 2)).__floor__() / 10**digits
            assert value == float(expected), (r.f, r.n, digits)
