"""Row filters of the portfolio reports.

Text filters compare ignoring case and edge spaces; a NULL value never matches
a given filter. Year ranges are written as date ranges so that they reach the
Parquet scan as pushed filters, which ``year(c)`` would not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.scalars import col, shift_months, text_key, year_of


def filter_year_range(df: DataFrame, column: str, lo: int | None, hi: int | None) -> DataFrame:
    """Inclusive range of calendar years of a date column."""
    c = F.col(column)
    if lo is not None:
        df = df.where(c >= F.lit(dt.date(lo, 1, 1)))
    if hi is not None:
        df = df.where(c <= F.lit(dt.date(hi, 12, 31)))
    return df


def text_in(column: "Column | str", values: Sequence[str]) -> Column:
    """column is one of values, ignoring case and edge spaces."""
    return text_key(column).isin([v.strip().lower() for v in values])


def filter_text(df: DataFrame, column: str, value: str) -> DataFrame:
    """Text column equals value, ignoring case and edge spaces."""
    return df.where(text_key(column) == value.strip().lower())


def filter_region(df: DataFrame, name: str) -> DataFrame:
    """Borrower region equals a value."""
    return filter_text(df, "region", name)


def filter_country(df: DataFrame, name: str) -> DataFrame:
    """Borrower country equals a value."""
    return filter_text(df, "country", name)


def filter_status(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Loan status is in a list."""
    return df.where(text_in("loan_status", values))


def filter_type(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Loan type is in a list."""
    return df.where(text_in("loan_type", values))


def latest_year(df: DataFrame, column: str, anchor_year: int | None, offset: int = 0) -> DataFrame:
    """Rows whose year of ``column`` is ``anchor_year - offset``; none when there is no anchor."""
    if anchor_year is None:
        return df.where(F.lit(False))
    year = anchor_year - offset
    c = F.col(column)
    return df.where((c >= F.lit(dt.date(year, 1, 1))) & (c <= F.lit(dt.date(year, 12, 31))))


def months_window(column: "Column | str", anchor: dt.date | None, months: int) -> Column:
    """Date within ``months`` months before (negative) or after (positive) the anchor,
    both ends included. A month shift keeps the day, clamped to the month's end."""
    c = col(column)
    if anchor is None:
        return F.lit(False)
    a = F.lit(anchor)
    if months < 0:
        return c.between(shift_months(a, months), a)
    return c.between(a, shift_months(a, months))


@dataclass(frozen=True)
class PortfolioFilters:
    """The dashboard filters. Each is optional; all given ones must hold."""

    year_from: int | None = None
    year_to: int | None = None
    region: str | None = None
    country: str | None = None
    statuses: Sequence[str] | None = None
    loan_types: Sequence[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        df = filter_year_range(df, "board_approval_date", self.year_from, self.year_to)
        if self.region is not None:
            df = filter_region(df, self.region)
        if self.country is not None:
            df = filter_country(df, self.country)
        if self.statuses is not None:
            df = filter_status(df, self.statuses)
        if self.loan_types is not None:
            df = filter_type(df, self.loan_types)
        return df


def apply_filters(df: DataFrame, filters: PortfolioFilters | None) -> DataFrame:
    return df if filters is None else filters.apply(df)


__all__ = [
    "PortfolioFilters", "apply_filters", "filter_country",
    "filter_region", "filter_status", "filter_text", "filter_type", "filter_year_range",
    "latest_year", "months_window", "text_in", "year_of",
]
