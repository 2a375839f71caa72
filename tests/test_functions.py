"""Column functions against plain-Python arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.functions.scalars import exact_ratio, shift_months


def half_up(n: Decimal, d: Decimal, scale: int) -> Decimal:
    return (n / d).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP) if d else None


cents = st.integers(min_value=-10**13, max_value=10**13).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=40, max_size=40))
def test_exact_ratio_matches_decimal_arithmetic(spark, pairs):
    pairs += [(Decimal("57.00"), Decimal("800.00")), (Decimal("1.00"), Decimal("0.00")),
              (Decimal("-1.00"), Decimal("8.00")), (Decimal("0.05"), Decimal("10.00"))]
    df = spark.createDataFrame(pairs, "n decimal(22,2), d decimal(22,2)")
    got = df.select(exact_ratio("n", "d", 4).alias("r")).collect()
    for (n, d), row in zip(pairs, got):
        assert row.r == half_up(n, d, 4)


def test_month_shift_clamps_to_month_end(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 31),), (dt.date(2024, 6, 30),)], "d date")
    got = df.select(shift_months("d", -3).alias("m3"), shift_months("d", -1).alias("m1")).collect()
    assert got[0].m3 == dt.date(2024, 2, 29) and got[0].m1 == dt.date(2024, 4, 30)
    assert got[1].m1 == dt.date(2024, 5, 30)


def test_counts_ratio(spark):
    df = spark.range(1).select(F.lit(2).alias("n"), F.lit(3).alias("d"))
    assert df.select(exact_ratio("n", "d", 4, 0, 0).alias("r")).first().r == Decimal("0.6667")
