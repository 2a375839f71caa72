"""Shares and counts of the latest snapshot's loans by type, status, status group
and borrower country.

Each report aggregates the rows at E down to one row per spelling (or code)
first; labelling, totals and the dimension lookup then run over those few rows,
so nothing row-sized is joined or windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.functions.scalars import bucket_values
from loanbook.operators import current as C
from loanbook.operators.aggregates import share_of_total
from loanbook.operators.current import CURRENT_ROWS_SQL, sql_exact_ratio
from loanbook.operators.dimensions import DIMENSIONS_SQL, countries_in_use
from loanbook.operators.filters import PortfolioFilters, apply_filters
from loanbook.operators.ordering import sort_by_measure
from loanbook.sources.tables import open_book


def share_by_text(rows: DataFrame, column: str) -> DataFrame:
    """One row per value of a text column compared ignoring case and edge spaces
    (NULL is its own group): the commonest trimmed spelling as label, ties to the
    smallest, count_loans and pct_of_total."""
    spellings = rows.groupBy(F.trim(F.col(column)).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    groups = spellings.groupBy(F.lower("spelling").alias("_key")).agg(
        F.sum("n").alias("count_loans"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("spelling").alias("s")))["s"].alias(column))
    shares = share_of_total(groups.select(column, "count_loans"))
    return sort_by_measure(shares, "count_loans", [column])


def share_by_group(rows: DataFrame, label: Column, name: str) -> DataFrame:
    groups = rows.groupBy(label.alias(name)).agg(F.count(F.lit(1)).alias("count_loans"))
    return sort_by_measure(share_of_total(groups), "count_loans", [name])


def loans_by_type(spark: SparkSession, source, as_of=None,
                  filters: PortfolioFilters | None = None) -> DataFrame:
    """loan_type, count_loans, pct_of_total of the loans at E; count descending."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    return share_by_text(apply_filters(rows, filters), "loan_type")


def loans_by_status(spark: SparkSession, source, as_of=None,
                    filters: PortfolioFilters | None = None) -> DataFrame:
    """loan_status, count_loans, pct_of_total of the loans at E; count descending."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    return share_by_text(apply_filters(rows, filters), "loan_status")


def status_group(column: "Column | str" = "loan_status") -> Column:
    """Finished for fully repaid, cancelled or transferred and terminated loans;
    Ongoing for everything else, NULL and unknown statuses included."""
    return bucket_values(column, {"Finished": S.FINISHED_STATUSES}, "Ongoing")


def loans_by_status_group(spark: SparkSession, source, as_of=None,
                          filters: PortfolioFilters | None = None) -> DataFrame:
    """status_group, count_loans, pct_of_total of the loans at E; count descending."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    return share_by_group(apply_filters(rows, filters), status_group(), "status_group")


def loans_by_country(spark: SparkSession, source, as_of=None,
                     filters: PortfolioFilters | None = None,
                     countries: DataFrame | None = None) -> DataFrame:
    """country, country_code, total_loans per borrower country with loans at E,
    named as the country dimension keeps it; count descending."""
    book = open_book(spark, source)
    rows, period = C.latest_rows(book, as_of)
    counts = (apply_filters(rows, filters).where(F.col("country_code").isNotNull())
              .groupBy("country_code").agg(F.count(F.lit(1)).alias("total_loans")))
    names = countries_in_use(book, period) if countries is None else countries
    out = counts.join(names.select("country_code", "country"), "country_code", "left")
    return sort_by_measure(out.select("country", "country_code", "total_loans"),
                           "total_loans", ["country_code"])


def _share_sql(column: str) -> str:
    return CURRENT_ROWS_SQL + f""",
spellings AS (SELECT trim({column}) AS spelling, count(*) AS n FROM latest GROUP BY 1),
groups AS (
    SELECT lower(spelling) AS k, sum(n) AS count_loans,
           arg_min(spelling, (-n, spelling)) AS label
    FROM spellings GROUP BY 1
)
SELECT label AS {column}, CAST(count_loans AS BIGINT) AS count_loans,
       {sql_exact_ratio("count_loans", "(SELECT sum(count_loans) FROM groups)", 4, 0, 0)} AS pct_of_total
FROM groups
"""


# Expected-result SQL (DuckDB) of the breakdowns, over loan_snapshot and snapshot_batch.
LOANS_BY_TYPE_SQL = _share_sql("loan_type")
LOANS_BY_STATUS_SQL = _share_sql("loan_status")
LOANS_BY_STATUS_GROUP_SQL = CURRENT_ROWS_SQL + f""",
groups AS (
    SELECT CASE WHEN lower(trim(loan_status)) IN ('fully repaid', 'fully cancelled',
                'fully transferred', 'terminated') THEN 'Finished' ELSE 'Ongoing' END AS status_group,
           count(*) AS count_loans
    FROM latest GROUP BY 1
)
SELECT status_group, count_loans,
       {sql_exact_ratio("count_loans", "(SELECT sum(count_loans) FROM groups)", 4, 0, 0)} AS pct_of_total
FROM groups
"""
LOANS_BY_COUNTRY_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + """
SELECT c.country, l.country_code, count(*) AS total_loans
FROM latest l LEFT JOIN countries c ON l.country_code = c.country_code
WHERE l.country_code IS NOT NULL
GROUP BY l.country_code, c.country
"""
