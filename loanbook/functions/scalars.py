"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c: "Column | str") -> Column:
    """Calendar year of a date, as int."""
    return F.year(col(c)).cast("int")


def shift_months(c: "Column | str", months: int) -> Column:
    """Shifts a date by whole months; the day is kept and clamped to the month's end
    (31 May less three months is 29 February in a leap year)."""
    return F.add_months(col(c), months)


def text_key(c: "Column | str") -> Column:
    """Grouping and matching key for free text: edge spaces dropped, lower case."""
    return F.lower(F.trim(col(c)))


def bucket_values(c: "Column | str", groups: dict[str, Iterable[str]], default: str) -> Column:
    """Searched CASE over IN lists, comparing text ignoring case and edge spaces.
    A NULL or unlisted value gets ``default``."""
    key = text_key(c)
    expr = None
    for label, values in groups.items():
        cond = key.isin([v.strip().lower() for v in values])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def replace_zero(c: "Column | str", value=1) -> Column:
    """Swaps a zero for ``value``; NULL stays NULL."""
    c = col(c)
    return F.when(c == 0, F.lit(value)).otherwise(c)


def _unscaled(c: Column, scale: int) -> Column:
    """The integer 10**scale * c, as decimal(38,0); exact for decimals of that scale."""
    return (c * F.lit(10 ** scale).cast(T.DecimalType(19, 0))).cast(T.DecimalType(38, 0))


def floor_divide(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integral decimals with b > 0.

    Decimal division rounds its last digit, which can carry a quotient just
    below an integer up to it; one multiplication checks and corrects that.
    """
    approx = F.floor(F.try_divide(a, b)).cast(T.DecimalType(38, 0))
    return F.when(approx * b > a, approx - 1).otherwise(approx).cast(T.DecimalType(38, 0))


def exact_ratio(num: "Column | str", den: "Column | str", scale: int,
                num_scale: int = 2, den_scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as decimal(38, scale).

    Computed in integers, so no intermediate rounding can move a tie. ``num_scale``
    and ``den_scale`` are the decimal scales of the inputs (0 for counts). NULL when
    either side is NULL or the divisor is zero.
    """
    n = _unscaled(col(num), num_scale) * F.lit(10 ** den_scale).cast(T.DecimalType(19, 0))
    d = _unscaled(col(den), den_scale) * F.lit(10 ** num_scale).cast(T.DecimalType(19, 0))
    n = n.cast(T.DecimalType(38, 0))
    d = d.cast(T.DecimalType(38, 0))
    sign = (F.signum(n) * F.signum(d)).cast(T.DecimalType(1, 0))
    abs_n = F.abs(n)
    abs_d = F.abs(d)
    twice_n = (abs_n * F.lit(2 * 10 ** scale).cast(T.DecimalType(19, 0)) + abs_d).cast(T.DecimalType(38, 0))
    twice_d = (abs_d * F.lit(2).cast(T.DecimalType(1, 0))).cast(T.DecimalType(38, 0))
    units = (floor_divide(twice_n, twice_d) * sign).cast(T.DecimalType(38, 0))
    if scale == 0:
        step = F.lit(1).cast(T.DecimalType(1, 0))
    else:
        step = F.lit(f"{10 ** -scale:.{scale}f}").cast(T.DecimalType(scale + 1, scale))
    return F.when(abs_d != 0, (units * step).cast(T.DecimalType(38, scale)))
