"""Aggregations of the portfolio reports.

Sums stay exact decimals (a sum of decimal(12,2) is decimal(22,2)); ratios and
means are computed in integers and rounded half away from zero. Every
aggregate here is partial-then-final, so a hot group (one country may hold a
tenth of the rows) is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.scalars import col, exact_ratio, replace_zero


def distinct_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Distinct rows reduced to one per key: the smallest by ``order`` (then by value)."""
    others = [c for c in df.columns if c != key]
    ranked = df.distinct().groupBy(key).agg(F.min(F.struct(*order, *[c for c in others if c not in order])).alias("_r"))
    return ranked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def ratio_of_sums(num: "Column | str", den: "Column | str", scale: int = 4,
                  zero_as_one: bool = False) -> Column:
    """Ratio of two decimal(., 2) sums to ``scale`` places.

    With ``zero_as_one`` a zero divisor is replaced by 1, so the ratio equals the
    numerator; otherwise a zero divisor gives NULL.
    """
    d = replace_zero(den, 1) if zero_as_one else col(den)
    return exact_ratio(num, d, scale, num_scale=2, den_scale=2)


def share_of_total(grouped: DataFrame, count_col: str = "count_loans",
                   out: str = "pct_of_total", scale: int = 4) -> DataFrame:
    """Each group's count over the total of all groups, exact to ``scale`` places.

    ``grouped`` is already aggregated (one row per group), so the unpartitioned
    window that totals it runs over a handful of rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(out, exact_ratio(F.col(count_col), total, scale, num_scale=0, den_scale=0))
