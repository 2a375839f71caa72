"""A six-loan book with known answers to the dashboard reports.

All rows are made up for the test. EC and PE are in region LAC, NA in AFR, and GB
appears only as a guarantor. A dash in the comments means NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanbook import schema as S
from loanbook.plans import breakdowns, exposure, kpis, listings, trends
from loanbook.sources.tables import LoanBook

D = dt.date
COUNTRY = {"EC": ("Ecuador", "LAC"), "PE": ("Peru", "LAC"), "NA": ("Namibia", "AFR"), "GB": ("Britain", None)}

# period, loan, country, guarantor, project, type, status, rate, principal, cancelled, undisbursed,
# disbursed, repaid, due, fx, obligation, repaid3, due3, approved, last disbursed, last repayment
LOANS = [
    (D(2024, 4, 30), "A1", "EC", "EC", "P1", "FSL", "Repaying", "0.05", 1000, 0, 0, 1000, 300, 700, 0, 700, 0, 0,
     D(2020, 6, 15), D(2021, 1, 10), D(2024, 8, 31)),
    (D(2024, 5, 31), "A1", "EC", "EC", "P1", "FSL", "Repaying", "0.05", 1000, 0, 0, 1000, 400, 600, 0, 600, 0, 0,
     D(2020, 6, 15), D(2021, 1, 10), D(2024, 8, 31)),
    (D(2024, 5, 31), "A2", "EC", "GB", "P1", "SCL", "Fully Repaid", "0", 500, 100, 0, 400, 350, 0, 0, 0, 50, 0,
     D(2020, 9, 1), D(2024, 4, 29), D(2024, 5, 30)),
    (D(2024, 5, 31), "A3", "NA", "NA", "P2", "FSL", "Effective", "0.03", 2000, 0, 1000, 1000, 100, 800, -10, 890,
     None, 100, D(2023, 3, 1), D(2024, 4, 30), D(2024, 5, 31)),
    (D(2024, 5, 31), "A4", "NA", None, "P3", "FSL", None, None, 300, 0, 300, 0, 0, 0, 0, 0, 0, 0,
     D(2024, 2, 29), None, D(2024, 9, 1)),
    (D(2024, 5, 31), "A5", "PE", None, "P4", "SCL", "Fully Cancelled", "0", 200, 200, 0, 0, 0, 0, 5, 5, 0, 0,
     D(2024, 2, 28), None, None),
]


def _row(t, batch_id):
    (period, loan, code, gcode, project, ltype, status, rate, principal, cancelled, undisbursed, disbursed,
     repaid, due, fx, obligation, repaid3, due3, approved, last_disbursed, last_repayment) = t
    amount = (lambda v: None if v is None else Decimal(v).quantize(Decimal("0.01")))
    values = {
        "end_of_period": period, "loan_number": loan, "region": COUNTRY[code][1], "country_code": code,
        "country": COUNTRY[code][0], "borrower": "Borrower " + loan, "guarantor_country_code": gcode,
        "guarantor": COUNTRY[gcode][0] if gcode else None, "loan_type": ltype, "loan_status": status,
        "interest_rate": None if rate is None else Decimal(rate).quantize(Decimal("0.000001")),
        "currency_of_commitment": "USD", "project_id": project, "project_name": "Project " + project,
        "original_principal_amount": amount(principal), "cancelled_amount": amount(cancelled),
        "undisbursed_amount": amount(undisbursed), "disbursed_amount": amount(disbursed),
        "repaid_to_bank": amount(repaid), "due_to_bank": amount(due), "exchange_adjustment": amount(fx),
        "borrowers_obligation": amount(obligation), "sold_third_party": amount(0),
        "repaid_third_party": amount(repaid3), "due_third_party": amount(due3), "loans_held": amount(0),
        "first_repayment_date": None, "last_repayment_date": last_repayment, "agreement_signing_date": None,
        "board_approval_date": approved, "effective_date_most_recent": None, "closed_date_most_recent": None,
        "last_disbursement_date": last_disbursed,
    }
    return tuple(values[c] for c in S.SNAPSHOT_COLUMNS) + (batch_id,)


@pytest.fixture(scope="module")
def book(spark):
    rows = [_row(t, 1 if t[0] == D(2024, 4, 30) else 2) for t in LOANS]
    # A stopped batch whose rows must never count, and an exact copy inside batch 2.
    rows.append(_row(LOANS[1][:8] + (9999,) + LOANS[1][9:], 3))
    rows.append(_row(LOANS[2], 2))
    batches = [(1, D(2024, 4, 30), "csv", dt.datetime(2024, 5, 5), dt.datetime(2024, 5, 5, 1)),
               (2, D(2024, 5, 31), "api", dt.datetime(2024, 6, 5), dt.datetime(2024, 6, 5, 1)),
               (3, D(2024, 5, 31), "api", dt.datetime(2024, 6, 9), None)]
    return LoanBook(spark, snapshot=spark.createDataFrame(rows, S.HISTORY_SCHEMA),
                    batches=spark.createDataFrame(batches, S.BATCH_SCHEMA))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_headline_figures(spark, book):
    assert one(kpis.latest_period(spark, book)).latest_eop == D(2024, 5, 31)
    assert one(kpis.approval_year_count(spark, book)).n_years == 3
    k = one(kpis.portfolio_kpis(spark, book))
    assert (k.total_commitment, k.total_cancelled, k.total_disbursed, k.total_undisbursed) == (4000, 300, 2400, 1300)
    assert k.total_repaid == 800  # A3 has a NULL operand, so not 900
    assert (k.total_due, k.count_projects, k.pct_due) == (1495, 4, Decimal("0.6229"))
    assert (k.avg_orig_p_amount, k.avg_int_rate) == (Decimal("800.00"), Decimal("0.0400"))
    assert k.total_loans == 5
    assert one(kpis.loans_ytd(spark, book)).total_loans == 2
    assert one(kpis.loans_pytd(spark, book)).total_loans == 1


def test_yearly_trends(spark, book):
    yoy = [tuple(r) for r in trends.loans_yoy_change(spark, book).collect()]
    assert yoy == [(2020, 2, None, None, None), (2023, 1, 2, -1, Decimal("-0.5000")),
                   (2024, 2, 1, 1, Decimal("1.0000"))]
    assert [tuple(r) for r in trends.loans_running_total(spark, book).collect()] == [
        (2020, 2, 2), (2023, 1, 3), (2024, 2, 5)]
    assert [tuple(r) for r in trends.countries_per_year(spark, book).collect()] == [(2020, 1), (2023, 1), (2024, 2)]


def test_shares(spark, book):
    assert {tuple(r) for r in breakdowns.loans_by_type(spark, book).collect()} == {
        ("FSL", 3, Decimal("0.6000")), ("SCL", 2, Decimal("0.4000"))}
    assert {tuple(r) for r in breakdowns.loans_by_status_group(spark, book).collect()} == {
        ("Ongoing", 3, Decimal("0.6000")), ("Finished", 2, Decimal("0.4000"))}
    status = breakdowns.loans_by_status(spark, book).collect()
    assert len(status) == 5 and {(r.count_loans, r.pct_of_total) for r in status} == {(1, Decimal("0.2000"))}
    assert {(r.country_code, r.total_loans) for r in breakdowns.loans_by_country(spark, book).collect()} == {
        ("EC", 2), ("NA", 2), ("PE", 1)}


def test_exposure(spark, book):
    regions = {r.region: (r.total_disbursed, r.total_repaid, r.total_due, r.pct_due)
               for r in exposure.exposure_by_region(spark, book).collect()}
    assert regions == {"LAC": (1400, 800, 605, Decimal("0.4321")), "AFR": (1000, 0, 890, Decimal("0.8900"))}
    countries = {r.country_code: (r.total_disbursed, r.total_repaid, r.total_due, r.pct_due)
                 for r in exposure.exposure_by_country(spark, book).collect()}
    assert countries == {"EC": (1400, 800, 600, Decimal("0.4286")), "NA": (1000, 0, 890, Decimal("0.8900")),
                         "PE": (0, 0, 5, Decimal("5.0000"))}


def test_listings(spark, book):
    assert [r.loan_number for r in listings.recent_approvals(spark, book).collect()] == ["A4"]
    assert [r.loan_number for r in listings.recent_disbursements(spark, book).collect()] == ["A3"]
    upcoming = [(r.loan_number, r.total_due) for r in listings.upcoming_final_repayments(spark, book).collect()]
    assert upcoming == [("A3", Decimal("900.00")), ("A1", Decimal("600.00"))]


def test_filters_and_as_of(spark, book):
    from loanbook.operators.filters import PortfolioFilters
    f = one(kpis.filtered_portfolio_kpis(spark, book, PortfolioFilters(region=" lac ", statuses=["repaying"])))
    assert (f.total_loans, f.total_commitment) == (1, 1000)
    earlier = one(kpis.total_loans(spark, book, as_of="2024-05-15"))
    assert earlier.total_loans == 1


def test_approval_year_anchor_ignores_superseded_versions(spark, book):
    from loanbook.operators.current import latest_approval_year
    # A restatement (batch 4, finished last) moves A5's approval back to 2019; the
    # superseded version carried 2026, which must not become the anchor.
    later = LOANS[5][:18] + (D(2026, 1, 1),) + LOANS[5][19:]
    restated = LOANS[5][:18] + (D(2019, 1, 1),) + LOANS[5][19:]
    rows = [_row(t, 2) for t in LOANS[1:5]] + [_row(later, 2), _row(restated, 4)]
    batches = [(2, D(2024, 5, 31), "api", dt.datetime(2024, 6, 5), dt.datetime(2024, 6, 5, 1)),
               (4, D(2024, 5, 31), "csv", dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1, 1))]
    restatement = LoanBook(spark, snapshot=spark.createDataFrame(rows, S.HISTORY_SCHEMA),
                           batches=spark.createDataFrame(batches, S.BATCH_SCHEMA))
    assert latest_approval_year(restatement, D(2024, 5, 31)) == 2024
    assert one(kpis.loans_ytd(spark, restatement)).total_loans == 1
