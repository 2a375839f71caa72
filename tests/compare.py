"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal


def normal(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value.is_finite() else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=sort_key)


def assert_same_rows(spark_rows, duck_rows) -> None:
    got, want = normal_rows(spark_rows), normal_rows(duck_rows)
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; only in Spark: {only_got}; "
                             f"only expected: {only_want}")
