"""Country and project attributes as the warehouse dimensions keep them.

The dimensions are insert-only: the first name loaded for a key is kept, and a
later rename never changes it. "First" is the key's earliest period among
current rows. For countries, a code appears in two roles: as a borrower (with
country name and region) and as a guarantor (with the guarantor name and no
region). Within a period the borrower role comes first; within the chosen
rows a non-NULL value wins over NULL, then the smallest in code-point order.

Each dimension is one minimum per key, taken before and after the shuffle, so the
shuffle carries at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.current import rows_of_first_periods
from loanbook.sources.tables import LoanBook


def country_appearances(current: DataFrame, order: list[str]) -> DataFrame:
    """Distinct (code, *order, role, name, region); role 0 borrower, 1 guarantor."""
    roles = F.array(
        F.struct(F.col("country_code").alias("code"), F.lit(0).alias("role"),
                 F.col("country").alias("name"), F.col("region").alias("region")),
        F.struct(F.col("guarantor_country_code").alias("code"), F.lit(1).alias("role"),
                 F.col("guarantor").alias("name"), F.lit(None).cast("string").alias("region")),
    )
    return (current.select(*order, F.inline(roles))
            .where(F.col("code").isNotNull())
            .distinct())


def _earliest(order: list[str], value: str) -> Column:
    """The value of the smallest ``order`` tuple, preferring non-NULL values, then
    the smallest: min over (order..., value is NULL, value)."""
    ranked = F.struct(*[F.col(c) for c in order], F.col(value).isNull().alias("_null"),
                      F.col(value).alias("_v"))
    return F.min(ranked)["_v"]


def country_attributes(current: DataFrame, first_by: tuple[str, ...] = ("end_of_period",)) -> DataFrame:
    """country_code, country, region, is_guarantor: one row per code seen in either role.

    ``first_by`` are the columns that decide which rows of a code come first."""
    seen = country_appearances(current, [*first_by])
    order = [*first_by, "role"]
    return seen.groupBy(F.col("code").alias("country_code")).agg(
        _earliest(order, "name").alias("country"),
        _earliest(order, "region").alias("region"),
        F.max(F.col("role") == 1).alias("is_guarantor"))


def project_names(current: DataFrame, first_by: tuple[str, ...] = ("end_of_period",)) -> DataFrame:
    """project_id, project_name: the name from the project's first rows by ``first_by``."""
    seen = (current.select("project_id", *first_by, "project_name")
            .where(F.col("project_id").isNotNull())
            .distinct())
    return seen.groupBy("project_id").agg(_earliest([*first_by], "project_name").alias("project_name"))


def countries_in_use(book: LoanBook, period) -> DataFrame:
    """country_code, country, region of at least the codes in use at ``period``: from the
    stored dimension if the book has one, else from the periods that can name them."""
    if book.countries is not None:
        return book.countries.drop("is_guarantor")
    codes = F.array("country_code", "guarantor_country_code")
    return country_attributes(rows_of_first_periods(book, period, codes)).drop("is_guarantor")


def projects_in_use(book: LoanBook, period, wanted: Column) -> DataFrame:
    """project_id, project_name of at least the projects of the ``wanted`` loans at
    ``period``, from the stored dimension if the book has one."""
    if book.projects is not None:
        return book.projects
    return project_names(rows_of_first_periods(book, period, F.array("project_id"), wanted))


# Expected-result SQL (DuckDB): CTEs continuing the current-rows CTEs with the
# country attributes (``countries``) and project names (``projects``).
DIMENSIONS_SQL = """,
country_seen AS (
    SELECT DISTINCT code, end_of_period, role, name, region FROM (
        SELECT country_code AS code, end_of_period, 0 AS role, country AS name, region FROM cur
        UNION ALL
        SELECT guarantor_country_code, end_of_period, 1, guarantor, CAST(NULL AS VARCHAR) FROM cur
    ) WHERE code IS NOT NULL
),
countries AS (
    SELECT f.code AS country_code, f.country, f.region, g.is_guarantor FROM (
        SELECT code, min(name) AS country, min(region) AS region FROM (
            SELECT *, rank() OVER (PARTITION BY code ORDER BY end_of_period, role) AS r FROM country_seen
        ) WHERE r = 1 GROUP BY code
    ) f JOIN (SELECT code, bool_or(role = 1) AS is_guarantor FROM country_seen GROUP BY code) g
      ON f.code = g.code
),
projects AS (
    SELECT project_id, min(project_name) AS project_name FROM (
        SELECT project_id, project_name,
               rank() OVER (PARTITION BY project_id ORDER BY end_of_period) AS r
        FROM cur WHERE project_id IS NOT NULL
    ) WHERE r = 1 GROUP BY project_id
)
"""
