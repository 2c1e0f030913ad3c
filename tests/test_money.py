"""Exact half-up arithmetic against Python's decimal module."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions.money import div_half_up, growth_pct, mean_half_up, pct_half_up


def _expected(num, den, places):
    if den == 0:
        return None
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_division_rounds_half_away_from_zero(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        den = rng.choice([0, 1, 2, 3, 7, 8, 40, 400, 1000, rng.randint(1, 10**9)])
        # Mix random numerators with exact ties (x.5 at the last kept place).
        num = rng.randint(-10**12, 10**12) if rng.random() < 0.7 else (2 * rng.randint(-10**6, 10**6) + 1) * den
        rows.append((Decimal(num).scaleb(-2), Decimal(den).scaleb(-2) if rng.random() < 0.5 else Decimal(den)))
    df = spark.createDataFrame(rows, "num decimal(20,2), den decimal(20,2)")
    got = df.select("num", "den", div_half_up(F.col("num"), F.col("den"), 2).alias("q2"),
                    div_half_up(F.col("num"), F.col("den"), 1).alias("q1")).collect()
    for r in got:
        assert r.q2 == _expected(r.num, r.den, 2)
        assert r.q1 == _expected(r.num, r.den, 1)


def test_percent_mean_and_growth_helpers(spark):
    rows = [(Decimal("1.00"), Decimal("8.00"), 3), (Decimal("-0.05"), Decimal("1.00"), 0),
            (Decimal("200.01"), Decimal("-0.03"), 7), (Decimal("0.00"), Decimal("0.00"), 2)]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2), n int")
    out = df.select(pct_half_up(F.col("a"), F.col("b")).alias("pct"),
                    mean_half_up(F.col("a"), F.col("n")).alias("mean"),
                    growth_pct(F.col("a"), F.col("b")).alias("growth")).collect()
    assert [r.pct for r in out] == [Decimal("12.5"), Decimal("-5.0"), Decimal("-666700.0"), None]
    assert [r.mean for r in out] == [Decimal("0.33"), None, Decimal("28.57"), Decimal("0.00")]
    assert [r.growth for r in out] == [Decimal("-87.5"), Decimal("-105.0"), Decimal("-666800.0"), None]
