"""Small operators on made-up rows: keyed distinct, text filters, windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanbook.operators.aggregates import distinct_by_key, share_of_total
from loanbook.operators.filters import filter_region, filter_status, months_window
from loanbook.operators.windows import period_change, running_total


def test_distinct_by_key_is_stable(spark):
    df = spark.createDataFrame([("P1", 2, "b"), ("P1", 1, "z"), ("P1", 1, "a"), ("P2", 3, None)],
                               "project_id string, period int, name string")
    got = {tuple(r) for r in distinct_by_key(df, "project_id", ["period"]).collect()}
    assert got == {("P1", 1, "a"), ("P2", 3, None)}


def test_text_filters_ignore_case_and_spaces(spark):
    df = spark.createDataFrame([("Western Coast ", "Repaying"), ("western coast", "repaying "), (None, None)],
                               "region string, loan_status string")
    assert filter_region(df, "WESTERN COAST").count() == 2
    assert filter_status(df, ["Repaying"]).count() == 2


def test_month_window_both_ends_included(spark):
    e = dt.date(2024, 5, 31)
    df = spark.createDataFrame([(dt.date(2024, 4, 30),), (dt.date(2024, 4, 29),), (e,), (dt.date(2024, 8, 31),)],
                               "d date")
    assert [r.d for r in df.where(months_window("d", e, -1)).orderBy("d").collect()] == [dt.date(2024, 4, 30), e]
    assert [r.d for r in df.where(months_window("d", e, 3)).orderBy("d").collect()] == [e, dt.date(2024, 8, 31)]


def test_windows_over_grouped_rows(spark):
    df = spark.createDataFrame([(None, 1), (2020, 2), (2023, 1)], "year int, n long")
    changed = {r.year: (r.previous_year, r.abs_change) for r in period_change(df, "year", "n").collect()}
    assert changed == {None: (None, None), 2020: (1, 1), 2023: (2, -1)}
    totals = [r.running_total for r in running_total(df, "year", "n").orderBy(F.col("year").asc_nulls_first()).collect()]
    assert totals == [1, 3, 4]
    shares = {r.year: str(r.pct_of_total) for r in share_of_total(df, "n").collect()}
    assert shares == {None: "0.2500", 2020: "0.5000", 2023: "0.2500"}
