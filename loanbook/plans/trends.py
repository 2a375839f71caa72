"""Loans of the latest snapshot per year of board approval: counts with the change
from the previous year that has loans, a running total, and distinct borrower
countries per year.

The rows at E are aggregated to one row per year before any window runs, so
the unpartitioned windows see a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.scalars import year_of
from loanbook.operators import current as C
from loanbook.operators.current import CURRENT_ROWS_SQL, sql_exact_ratio
from loanbook.operators.filters import PortfolioFilters, apply_filters
from loanbook.operators.ordering import sort_ascending
from loanbook.operators.windows import period_change, running_total
from loanbook.sources.tables import open_book


def loans_per_year(rows: DataFrame) -> DataFrame:
    """year_approval (NULL for no approval date), total_loans."""
    return rows.groupBy(year_of("board_approval_date").alias("year_approval")).agg(
        F.count(F.lit(1)).alias("total_loans"))


def loans_yoy_change(spark: SparkSession, source, as_of=None,
                     filters: PortfolioFilters | None = None) -> DataFrame:
    """year_approval, total_loans, previous_year, abs_change, pct_change; the NULL
    year sorts first and the first row has no previous year."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    per_year = loans_per_year(apply_filters(rows, filters))
    out = period_change(per_year, "year_approval", "total_loans")
    return sort_ascending(out.select("year_approval", "total_loans", "previous_year",
                                     "abs_change", "pct_change"), "year_approval")


def loans_running_total(spark: SparkSession, source, as_of=None,
                        filters: PortfolioFilters | None = None) -> DataFrame:
    """year_approval, total_loans, running_total; the last running total is the
    number of loans at E."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    per_year = loans_per_year(apply_filters(rows, filters))
    return sort_ascending(running_total(per_year, "year_approval", "total_loans"), "year_approval")


def countries_per_year(spark: SparkSession, source, as_of=None,
                       filters: PortfolioFilters | None = None) -> DataFrame:
    """year_approval, distinct_countries: distinct borrower codes among loans at E."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    out = apply_filters(rows, filters).groupBy(year_of("board_approval_date").alias("year_approval")).agg(
        F.count_distinct("country_code").alias("distinct_countries"))
    return sort_ascending(out, "year_approval")


# Expected-result SQL (DuckDB) of the yearly trends, over loan_snapshot and snapshot_batch.
_PER_YEAR_SQL = CURRENT_ROWS_SQL + """,
per_year AS (
    SELECT CAST(year(board_approval_date) AS INTEGER) AS year_approval, count(*) AS total_loans
    FROM latest GROUP BY 1
)
"""
LOANS_YOY_CHANGE_SQL = _PER_YEAR_SQL + f"""
SELECT year_approval, total_loans, previous_year, total_loans - previous_year AS abs_change,
       {sql_exact_ratio("total_loans - previous_year", "previous_year", 4, 0, 0)} AS pct_change
FROM (SELECT *, lag(total_loans) OVER (ORDER BY year_approval NULLS FIRST) AS previous_year FROM per_year)
"""
LOANS_RUNNING_TOTAL_SQL = _PER_YEAR_SQL + """
SELECT year_approval, total_loans,
       CAST(sum(total_loans) OVER (ORDER BY year_approval NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM per_year
"""
COUNTRIES_PER_YEAR_SQL = CURRENT_ROWS_SQL + """
SELECT CAST(year(board_approval_date) AS INTEGER) AS year_approval,
       count(DISTINCT country_code) AS distinct_countries
FROM latest GROUP BY 1
"""
