"""Sorts with a stable order of ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_ascending(df: DataFrame, column: str) -> DataFrame:
    return df.orderBy(F.col(column).asc_nulls_first())


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Measure descending, then the keys ascending so ties come out in a stable order."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


def sort_multi_key(df: DataFrame, columns: Sequence[str], descending: bool) -> DataFrame:
    if descending:
        return df.orderBy(*[F.col(c).desc_nulls_last() for c in columns])
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
