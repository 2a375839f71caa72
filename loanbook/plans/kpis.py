"""Headline figures of the loan book: one-row reports over the latest snapshot,
the same figures under dashboard filters, and per period.

Every figure is a measure over current rows at E, the greatest period of the
current rows. E is resolved first (a scalar), so the rows at E are read with a
pushed-down period filter. All measures of a report share one aggregate, i.e.
one scan and one partial-then-final aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.scalars import exact_ratio
from loanbook.operators import current as C
from loanbook.operators.current import CURRENT_ROWS_SQL, sql_exact_ratio
from loanbook.operators.filters import PortfolioFilters, apply_filters, latest_year
from loanbook.sources.tables import LoanBook, open_book


def _nonzero_rate() -> Column:
    return F.when(F.col("interest_rate") != 0, F.col("interest_rate"))


# Raw aggregates; the reported measures below are built from these.
_AGGREGATES: dict[str, Callable[[], Column]] = {
    "total_loans": lambda: F.count(F.lit(1)),
    "count_projects": lambda: F.count_distinct("project_id"),
    "total_commitment": lambda: F.sum("original_principal_amount"),
    "total_cancelled": lambda: F.sum("cancelled_amount"),
    "total_disbursed": lambda: F.sum("disbursed_amount"),
    "total_undisbursed": lambda: F.sum("undisbursed_amount"),
    "total_due": lambda: F.sum("borrowers_obligation"),
    "total_repaid": lambda: F.sum(F.col("repaid_to_bank") + F.col("repaid_third_party")),
    "_n_principal": lambda: F.count("original_principal_amount"),
    "_sum_rate": lambda: F.sum(_nonzero_rate()),
    "_n_rate": lambda: F.count(_nonzero_rate()),
    "n_years": lambda: F.count_distinct(F.year("board_approval_date")),
}

# Reported measure -> (aggregates it needs, expression over them).
MEASURES: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    name: ((name,), (lambda n=name: F.col(n))) for name in (
        "total_loans", "count_projects", "total_commitment", "total_cancelled", "total_disbursed",
        "total_undisbursed", "total_due", "total_repaid", "n_years")
}
MEASURES["avg_orig_p_amount"] = (
    ("total_commitment", "_n_principal"),
    lambda: exact_ratio("total_commitment", "_n_principal", 2, num_scale=2, den_scale=0))
MEASURES["avg_int_rate"] = (
    ("_sum_rate", "_n_rate"),
    lambda: exact_ratio("_sum_rate", "_n_rate", 4, num_scale=6, den_scale=0))
MEASURES["pct_due"] = (
    ("total_due", "total_disbursed"),
    lambda: exact_ratio("total_due", "total_disbursed", 4))

PORTFOLIO_MEASURES = [
    "total_loans", "count_projects", "total_commitment", "total_cancelled", "total_disbursed",
    "total_undisbursed", "total_due", "total_repaid", "avg_orig_p_amount", "avg_int_rate", "pct_due",
]


def measure_row(rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The named measures over ``rows`` (grouped by ``by``), in one aggregate."""
    needed: list[str] = []
    for m in measures:
        for a in MEASURES[m][0]:
            if a not in needed:
                needed.append(a)
    aggregated = rows.groupBy(*by).agg(*[_AGGREGATES[a]().alias(a) for a in needed])
    return aggregated.select(*by, *[MEASURES[m][1]().alias(m) for m in measures])


def latest_measures(book: LoanBook, measures: Sequence[str], as_of=None,
                    filters: PortfolioFilters | None = None) -> DataFrame:
    rows, _ = C.latest_rows(book, as_of)
    return measure_row(apply_filters(rows, filters), measures)


def latest_period(spark: SparkSession, source, as_of=None) -> DataFrame:
    """latest_eop: the latest snapshot period loaded (NULL when nothing is loaded)."""
    book = open_book(spark, source)
    rows = C.loaded_rows(book).select("end_of_period")
    if as_of is not None:
        rows = rows.where(F.col("end_of_period") <= F.lit(C._as_date(as_of)))
    return rows.agg(F.max("end_of_period").alias("latest_eop"))


def approval_year_count(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """n_years: distinct calendar years of board approval among loans at E."""
    return latest_measures(open_book(spark, source), ["n_years"], as_of, filters)


def total_commitment(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_commitment: sum of original principal at E."""
    return latest_measures(open_book(spark, source), ["total_commitment"], as_of, filters)


def total_cancelled(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_cancelled: sum of cancelled amounts at E."""
    return latest_measures(open_book(spark, source), ["total_cancelled"], as_of, filters)


def total_disbursed(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_disbursed: sum of disbursed balances at E."""
    return latest_measures(open_book(spark, source), ["total_disbursed"], as_of, filters)


def total_undisbursed(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_undisbursed: sum of undisbursed balances at E."""
    return latest_measures(open_book(spark, source), ["total_undisbursed"], as_of, filters)


def total_repaid(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_repaid: sum of repaid-to-bank plus repaid-to-third-parties at E; a row
    with either side NULL adds nothing."""
    return latest_measures(open_book(spark, source), ["total_repaid"], as_of, filters)


def total_due(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_due: sum of the borrowers' obligation (with exchange adjustment) at E."""
    return latest_measures(open_book(spark, source), ["total_due"], as_of, filters)


def distinct_projects(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """count_projects: distinct project ids with a loan at E."""
    return latest_measures(open_book(spark, source), ["count_projects"], as_of, filters)


def pct_due(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """pct_due: obligation over disbursed at E, half up to 4 places; NULL for a zero divisor."""
    return latest_measures(open_book(spark, source), ["pct_due"], as_of, filters)


def avg_commitment(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """avg_orig_p_amount: mean original principal at E, half up to 2 places."""
    return latest_measures(open_book(spark, source), ["avg_orig_p_amount"], as_of, filters)


def avg_interest_rate(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """avg_int_rate: unweighted mean of the non-zero rates at E, half up to 4 places."""
    return latest_measures(open_book(spark, source), ["avg_int_rate"], as_of, filters)


def total_loans(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_loans: number of loans at E."""
    return latest_measures(open_book(spark, source), ["total_loans"], as_of, filters)


def _loans_in_approval_year(book: LoanBook, offset: int, as_of, filters) -> DataFrame:
    rows, period = C.latest_rows(book, as_of)
    anchor = C.latest_approval_year(book, period)
    rows = latest_year(apply_filters(rows, filters), "board_approval_date", anchor, offset)
    return measure_row(rows, ["total_loans"])


def loans_ytd(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_loans: loans at E approved in the latest approval year A (a whole calendar
    year; A is taken over current rows of every period up to E)."""
    return _loans_in_approval_year(open_book(spark, source), 0, as_of, filters)


def loans_pytd(spark: SparkSession, source, as_of=None, filters=None) -> DataFrame:
    """total_loans: loans at E approved in the calendar year before A."""
    return _loans_in_approval_year(open_book(spark, source), 1, as_of, filters)


def portfolio_kpis(spark: SparkSession, source, as_of=None) -> DataFrame:
    """All headline figures of the latest snapshot in one row, from one aggregate."""
    return latest_measures(open_book(spark, source), PORTFOLIO_MEASURES, as_of)


def filtered_portfolio_kpis(spark: SparkSession, source, filters: PortfolioFilters | None = None,
                            as_of=None) -> DataFrame:
    """total_loans, total_commitment, total_disbursed, total_due of the rows at E that
    pass the dashboard filters. E never depends on the filters."""
    return latest_measures(open_book(spark, source),
                           ["total_loans", "total_commitment", "total_disbursed", "total_due"],
                           as_of, filters)


def kpi_history(spark: SparkSession, source) -> DataFrame:
    """The headline counts and balances for every period, as if each were the latest.
    Amounts are balances: summing a column over periods is meaningless."""
    rows = C.current_rows(open_book(spark, source))
    return measure_row(rows, ["total_loans", "total_commitment", "total_disbursed", "total_due"],
                       by=["end_of_period"])


# Expected-result SQL (DuckDB) of the one-row figures, over loan_snapshot and snapshot_batch.
LATEST_PERIOD_SQL = CURRENT_ROWS_SQL + "SELECT max(end_of_period) AS latest_eop FROM cur"
APPROVAL_YEAR_COUNT_SQL = CURRENT_ROWS_SQL + (
    "SELECT count(DISTINCT year(board_approval_date)) AS n_years FROM latest")
TOTAL_COMMITMENT_SQL = CURRENT_ROWS_SQL + (
    "SELECT sum(original_principal_amount) AS total_commitment FROM latest")
TOTAL_CANCELLED_SQL = CURRENT_ROWS_SQL + "SELECT sum(cancelled_amount) AS total_cancelled FROM latest"
TOTAL_DISBURSED_SQL = CURRENT_ROWS_SQL + "SELECT sum(disbursed_amount) AS total_disbursed FROM latest"
TOTAL_UNDISBURSED_SQL = CURRENT_ROWS_SQL + (
    "SELECT sum(undisbursed_amount) AS total_undisbursed FROM latest")
TOTAL_REPAID_SQL = CURRENT_ROWS_SQL + (
    "SELECT sum(repaid_to_bank + repaid_third_party) AS total_repaid FROM latest")
TOTAL_DUE_SQL = CURRENT_ROWS_SQL + "SELECT sum(borrowers_obligation) AS total_due FROM latest"
DISTINCT_PROJECTS_SQL = CURRENT_ROWS_SQL + (
    "SELECT count(DISTINCT project_id) AS count_projects FROM latest")
PCT_DUE_SQL = CURRENT_ROWS_SQL + (
    "SELECT " + sql_exact_ratio("sum(borrowers_obligation)", "sum(disbursed_amount)", 4)
    + " AS pct_due FROM latest")
AVG_COMMITMENT_SQL = CURRENT_ROWS_SQL + (
    "SELECT " + sql_exact_ratio("sum(original_principal_amount)", "count(original_principal_amount)",
                                2, 2, 0) + " AS avg_orig_p_amount FROM latest")
AVG_INTEREST_RATE_SQL = CURRENT_ROWS_SQL + (
    "SELECT " + sql_exact_ratio("sum(interest_rate)", "count(interest_rate)", 4, 6, 0)
    + " AS avg_int_rate FROM latest WHERE interest_rate <> 0")
TOTAL_LOANS_SQL = CURRENT_ROWS_SQL + "SELECT count(*) AS total_loans FROM latest"
_APPROVAL_ANCHOR = "(SELECT max(year(board_approval_date)) FROM cur WHERE end_of_period <= (SELECT max(end_of_period) FROM cur))"
LOANS_YTD_SQL = CURRENT_ROWS_SQL + (
    f"SELECT count(*) AS total_loans FROM latest WHERE year(board_approval_date) = {_APPROVAL_ANCHOR}")
LOANS_PYTD_SQL = CURRENT_ROWS_SQL + (
    f"SELECT count(*) AS total_loans FROM latest WHERE year(board_approval_date) = {_APPROVAL_ANCHOR} - 1")
PORTFOLIO_KPIS_SQL = CURRENT_ROWS_SQL + (
    "SELECT count(*) AS total_loans, count(DISTINCT project_id) AS count_projects, "
    "sum(original_principal_amount) AS total_commitment, sum(cancelled_amount) AS total_cancelled, "
    "sum(disbursed_amount) AS total_disbursed, sum(undisbursed_amount) AS total_undisbursed, "
    "sum(borrowers_obligation) AS total_due, sum(repaid_to_bank + repaid_third_party) AS total_repaid, "
    + sql_exact_ratio("sum(original_principal_amount)", "count(original_principal_amount)", 2, 2, 0)
    + " AS avg_orig_p_amount, "
    + sql_exact_ratio("sum(CASE WHEN interest_rate <> 0 THEN interest_rate END)",
                      "count(CASE WHEN interest_rate <> 0 THEN interest_rate END)", 4, 6, 0)
    + " AS avg_int_rate, "
    + sql_exact_ratio("sum(borrowers_obligation)", "sum(disbursed_amount)", 4)
    + " AS pct_due FROM latest")
FILTERED_PORTFOLIO_KPIS_SQL = CURRENT_ROWS_SQL + (
    "SELECT count(*) AS total_loans, sum(original_principal_amount) AS total_commitment, "
    "sum(disbursed_amount) AS total_disbursed, sum(borrowers_obligation) AS total_due FROM latest")
KPI_HISTORY_SQL = CURRENT_ROWS_SQL + (
    "SELECT end_of_period, count(*) AS total_loans, sum(original_principal_amount) AS total_commitment, "
    "sum(disbursed_amount) AS total_disbursed, sum(borrowers_obligation) AS total_due "
    "FROM cur GROUP BY end_of_period")
