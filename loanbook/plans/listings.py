"""Loan listings of the latest snapshot: recent approvals, recent disbursements,
upcoming final repayments, and loans that dropped out of the latest period.

Each listing filters the rows at E on a date window relative to E (a month
shift keeps the day, clamped to the month's end) before anything else, so only
the matching loans reach the joins and the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import current as C
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.operators.dimensions import DIMENSIONS_SQL, projects_in_use
from loanbook.operators.filters import PortfolioFilters, apply_filters, months_window
from loanbook.operators.ordering import sort_multi_key
from loanbook.sources.tables import open_book


def recent_approvals(spark: SparkSession, source, as_of=None, months: int = 3,
                     filters: PortfolioFilters | None = None,
                     projects: DataFrame | None = None) -> DataFrame:
    """Loans at E approved from E minus ``months`` months to E, with the project name
    the project dimension keeps and the loan's terms; newest approval first."""
    book = open_book(spark, source)
    rows, period = C.latest_rows(book, as_of)
    approved = months_window("board_approval_date", period, -months)
    recent = apply_filters(rows, filters).where(F.col("project_id").isNotNull()).where(approved)
    names = projects_in_use(book, period, approved) if projects is None else projects
    out = recent.drop("project_name").join(names, "project_id", "left").select(
        "loan_number", "country_code", "loan_status", "loan_type", "project_name",
        "original_principal_amount", "interest_rate", "board_approval_date",
        "first_repayment_date", "agreement_signing_date", "effective_date_most_recent")
    return sort_multi_key(out, ["board_approval_date", "loan_number"], descending=True)


def recent_disbursements(spark: SparkSession, source, as_of=None, months: int = 1,
                         filters: PortfolioFilters | None = None) -> DataFrame:
    """Loans at E last disbursed from E minus ``months`` months to E, with the
    disbursed balance as stored; newest first."""
    rows, period = C.latest_rows(open_book(spark, source), as_of)
    out = (apply_filters(rows, filters)
           .where(months_window("last_disbursement_date", period, -months))
           .select("loan_number", "country_code", "loan_status", "loan_type",
                   "disbursed_amount", "last_disbursement_date"))
    return sort_multi_key(out, ["last_disbursement_date", "loan_number"], descending=True)


def upcoming_final_repayments(spark: SparkSession, source, as_of=None, months: int = 3,
                              filters: PortfolioFilters | None = None) -> DataFrame:
    """Loans at E whose final repayment falls from E to E plus ``months`` months, with
    total_due = due to the bank + due to third parties (no exchange adjustment);
    earliest first."""
    rows, period = C.latest_rows(open_book(spark, source), as_of)
    out = (apply_filters(rows, filters)
           .where(months_window("last_repayment_date", period, months))
           .select("loan_number", "country_code", "loan_status", "loan_type",
                   (F.col("due_to_bank") + F.col("due_third_party")).alias("total_due"),
                   "last_repayment_date"))
    return sort_multi_key(out, ["last_repayment_date", "loan_number"], descending=False)


def loans_dropped_from_latest(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Loans with a current row in the period before E and none at E, with their
    status, country and obligation in that earlier period."""
    book = open_book(spark, source)
    period = C.latest_period(book, as_of)
    before = C.previous_period(book, period)
    earlier = C.current_rows(book, C.period_equals(before))
    # A loan has a current row at E exactly when one of its rows at E is in a
    # finished batch, so the loan numbers at E need no resolution.
    at_latest = C.loaded_rows(book).where(C.period_equals(period)).select("loan_number").distinct()
    out = earlier.join(at_latest, "loan_number", "left_anti").select(
        "loan_number", "loan_status", "country_code", "borrowers_obligation")
    return out.orderBy("loan_number")


# Expected-result SQL (DuckDB) of the listings, over loan_snapshot and snapshot_batch.
RECENT_APPROVALS_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + """
SELECT l.loan_number, l.country_code, l.loan_status, l.loan_type, p.project_name,
       l.original_principal_amount, l.interest_rate, l.board_approval_date,
       l.first_repayment_date, l.agreement_signing_date, l.effective_date_most_recent
FROM latest l LEFT JOIN projects p ON l.project_id = p.project_id
WHERE l.project_id IS NOT NULL
  AND l.board_approval_date BETWEEN CAST(l.end_of_period - INTERVAL 3 MONTH AS DATE) AND l.end_of_period
"""
RECENT_DISBURSEMENTS_SQL = CURRENT_ROWS_SQL + """
SELECT loan_number, country_code, loan_status, loan_type, disbursed_amount, last_disbursement_date
FROM latest
WHERE last_disbursement_date BETWEEN CAST(end_of_period - INTERVAL 1 MONTH AS DATE) AND end_of_period
"""
UPCOMING_FINAL_REPAYMENTS_SQL = CURRENT_ROWS_SQL + """
SELECT loan_number, country_code, loan_status, loan_type, due_to_bank + due_third_party AS total_due,
       last_repayment_date
FROM latest
WHERE last_repayment_date BETWEEN end_of_period AND CAST(end_of_period + INTERVAL 3 MONTH AS DATE)
"""
LOANS_DROPPED_FROM_LATEST_SQL = CURRENT_ROWS_SQL + """,
e1 AS (SELECT max(end_of_period) AS p FROM cur WHERE end_of_period < (SELECT max(end_of_period) FROM cur))
SELECT loan_number, loan_status, country_code, borrowers_obligation
FROM cur WHERE end_of_period = (SELECT p FROM e1)
  AND loan_number NOT IN (SELECT loan_number FROM latest)
"""
