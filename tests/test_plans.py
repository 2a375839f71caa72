"""Plan shape: period filters reach the Parquet scan, scans read only the needed
columns, and no report runs Python code per row."""

from __future__ import annotations

import pytest

from loanbook.plans import breakdowns, exposure, kpis, listings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [kpis.total_commitment, kpis.portfolio_kpis, breakdowns.loans_by_type,
                                   listings.recent_disbursements, exposure.exposure_by_country])
def test_latest_period_reaches_the_scan(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "EqualTo(end_of_period,2024-12-31)" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = kpis.total_commitment(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "loan_snapshot" in line and "ReadSchema" in line]
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "borrower" not in schema and "project_name" not in schema


def test_resolution_limits_copies_before_the_shuffle(spark, sf001):
    df = kpis.total_loans(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text
