"""Reports over a stored warehouse, names from the earliest period, and broken references.
All rows but those of the first test are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.operators.current import current_rows, rows_of_first_periods
from loanbook.plans import breakdowns, exposure, kpis, listings, trends
from loanbook.plans.warehouse import create_warehouse, load_snapshot, open_warehouse, stored_key_violations
from loanbook.plans.warehouse_store import WarehouseStore
from loanbook.sources.tables import LoanBook, open_book
from tests.compare import assert_same_rows
from tests.test_warehouse import staged

APR, MAY, JUN = dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 30)

REPORTS = [
    kpis.portfolio_kpis, trends.loans_running_total, breakdowns.loans_by_type, breakdowns.loans_by_country,
    exposure.exposure_by_region, exposure.exposure_by_guarantor, listings.recent_approvals,
    listings.upcoming_final_repayments,
]


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    source = f"{data_dir}/sf0.001"
    root = str(tmp_path_factory.mktemp("warehouse"))
    create_warehouse(spark, root, current_rows(open_book(spark, source)))
    return source, root


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_a_report_reads_the_same_from_the_warehouse(spark, stored, report):
    source, root = stored
    assert_same_rows(report(spark, open_warehouse(spark, root)).collect(), report(spark, source).collect())


def test_a_loaded_period_shows_in_reports(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    create_warehouse(spark, root, staged(spark, [(MAY, "A1", "EC", None, "P1", "First", "LAC")]))
    load_snapshot(spark, root, staged(spark, [(JUN, "A1", "EC", None, "P1", "First", "LAC"),
                                              (JUN, "A2", "PE", None, "P2", "Second", "LAC")]), "june")
    book = open_warehouse(spark, root)
    assert kpis.latest_period(spark, book).first()[0] == JUN
    assert {r.country_code for r in breakdowns.loans_by_country(spark, book).collect()} == {"EC", "PE"}


def history(spark, loads):
    """A book of finished loads, one list of staged rows each."""
    rows = [staged(spark, load).withColumn("batch_id", F.lit(n).cast("long")) for n, load in enumerate(loads)]
    snapshot = rows[0]
    for more in rows[1:]:
        snapshot = snapshot.unionByName(more)
    batches = [(n, load[0][0], "made up", dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 2, n)) for n, load in enumerate(loads)]
    return LoanBook(spark, snapshot=snapshot, batches=spark.createDataFrame(batches, S.BATCH_SCHEMA))


def periods(rows):
    return {r[0] for r in rows.select("end_of_period").distinct().collect()}


def test_names_need_only_the_periods_they_come_from(spark):
    book = history(spark, [[(p, "A1", "EC", None, "P1", "First", "LAC")] for p in (APR, MAY, JUN)])
    assert periods(rows_of_first_periods(book, JUN, F.array("country_code"))) == {APR}


def test_a_replaced_first_row_names_nothing(spark):
    """The only row of EC in April is loaded again as PE, so EC is named by May."""
    book = history(spark, [[(APR, "A1", "EC", None, "P1", "Wrong", "OLD")], [(APR, "A1", "PE", None, "P1", "Right", "LAC")],
                           [(MAY, "A1", "EC", None, "P1", "Later", "NEW")], [(JUN, "A1", "EC", None, "P1", "Last", "LAST")]])
    assert [r.region for r in exposure.exposure_by_region(spark, book).collect()] == ["NEW"]


def test_every_broken_reference_is_reported(spark, scratch_dir):
    rows = staged(spark, [(MAY, f"A{n}", "EC", "GB", "P1", "First", "LAC") for n in range(3)])
    create_warehouse(spark, scratch_dir, rows)
    assert stored_key_violations(spark, scratch_dir).isEmpty()
    stray = staged(spark, [(MAY, "B1", "XX", "YY", "P9", "Unknown", "LAC")])
    load = WarehouseStore(spark, scratch_dir).begin("stray")
    load.write("loans", stray)
    load.commit()
    assert {(r.loan_number, r.violation) for r in stored_key_violations(spark, scratch_dir).collect()} == {
        ("B1", "no money row"), ("B1", "no dates row"), ("B1", "no third-party row"), ("B1", "project not in projects"),
        ("B1", "country not in countries"), ("B1", "guarantor country not in countries")}
