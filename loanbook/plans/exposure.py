"""Disbursed, repaid and owed balances of the latest snapshot per borrower region,
borrower country and guarantor country, and per region for every period.

The rows are first summed per country code (a partial-then-final aggregate, so
a country holding a tenth of the loans is reduced map-side); the country
dimension is then joined to one row per code, and regions are summed from
those. Sums stay exact decimals; the owed share divides by the disbursed sum
with a zero sum replaced by 1, rounded half up to 4 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators import current as C
from loanbook.operators.aggregates import ratio_of_sums
from loanbook.operators.current import CURRENT_ROWS_SQL, sql_exact_ratio
from loanbook.operators.dimensions import DIMENSIONS_SQL, countries_in_use, country_attributes
from loanbook.operators.filters import PortfolioFilters, apply_filters
from loanbook.operators.ordering import sort_by_measure
from loanbook.sources.tables import open_book

SUM22 = T.DecimalType(22, 2)
SUM23 = T.DecimalType(23, 2)


def balances_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: loans, total_disbursed, total_repaid (rows with both repaid parts
    only), total_due."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("disbursed_amount").alias("total_disbursed"),
        F.sum(F.col("repaid_to_bank") + F.col("repaid_third_party")).alias("total_repaid"),
        F.sum("borrowers_obligation").alias("total_due"))


def with_pct_due(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_due", ratio_of_sums("total_due", "total_disbursed", 4, zero_as_one=True))


def _resum(df: DataFrame, keys: list) -> DataFrame:
    """Sums per-code balances up to coarser keys, keeping the report types."""
    return df.groupBy(*keys).agg(
        F.sum("total_disbursed").cast(SUM22).alias("total_disbursed"),
        F.sum("total_repaid").cast(SUM23).alias("total_repaid"),
        F.sum("total_due").cast(SUM22).alias("total_due"),
        F.sum("loans").alias("loans"))


def country_dimension(book, period, countries: DataFrame | None) -> DataFrame:
    """The country dimension as of ``period``: the one given (for example the
    warehouse's, maintained insert-only by the loads), or derived from the periods in
    which the codes in use first appear."""
    return countries_in_use(book, period) if countries is None else countries


def exposure_by_code(book, code_column: str, name: str, as_of=None,
                     filters: PortfolioFilters | None = None,
                     countries: DataFrame | None = None) -> DataFrame:
    rows, period = C.latest_rows(book, as_of)
    rows = apply_filters(rows, filters).where(F.col(code_column).isNotNull())
    per_code = balances_by(rows, [code_column])
    names = country_dimension(book, period, countries).select(
        F.col("country_code").alias(code_column), F.col("country").alias(name))
    out = with_pct_due(per_code.join(names, code_column, "left"))
    out = out.select(name, code_column, "total_disbursed", "total_repaid", "total_due", "pct_due")
    return sort_by_measure(out, "total_disbursed", [code_column])


def exposure_by_country(spark: SparkSession, source, as_of=None,
                        filters: PortfolioFilters | None = None,
                        countries: DataFrame | None = None) -> DataFrame:
    """country, country_code, total_disbursed, total_repaid, total_due, pct_due per
    borrower country at E; disbursed descending. ``countries`` may pass a prebuilt
    country dimension."""
    return exposure_by_code(open_book(spark, source), "country_code", "country", as_of, filters, countries)


def exposure_by_guarantor(spark: SparkSession, source, as_of=None,
                          filters: PortfolioFilters | None = None,
                          countries: DataFrame | None = None) -> DataFrame:
    """guarantor, guarantor_country_code and the same balances per guarantor country
    at E (loans without a guarantor left out); disbursed descending."""
    return exposure_by_code(open_book(spark, source), "guarantor_country_code", "guarantor",
                            as_of, filters, countries)


def regional_balances(per_code: DataFrame, regions: DataFrame, by: list[str]) -> DataFrame:
    """Sums per-code balances (with ``loans``) to regions compared ignoring case and
    edge spaces; each region is labelled with its commonest trimmed spelling
    (counting loans), ties to the smallest."""
    joined = per_code.join(regions, "country_code", "left").withColumn("spelling", F.trim("region"))
    per_spelling = _resum(joined, [*by, F.lower("spelling").alias("_key"), "spelling"])
    return per_spelling.groupBy(*by, "_key").agg(
        F.sum("total_disbursed").cast(SUM22).alias("total_disbursed"),
        F.sum("total_repaid").cast(SUM23).alias("total_repaid"),
        F.sum("total_due").cast(SUM22).alias("total_due"),
        F.min(F.struct((-F.col("loans")).alias("neg_n"), F.col("spelling").alias("s")))["s"].alias("region"))


def exposure_by_region(spark: SparkSession, source, as_of=None,
                       filters: PortfolioFilters | None = None,
                       countries: DataFrame | None = None) -> DataFrame:
    """region, total_disbursed, total_repaid, total_due, pct_due per borrower region at
    E, the region being the one the country dimension keeps; disbursed descending."""
    book = open_book(spark, source)
    rows, period = C.latest_rows(book, as_of)
    rows = apply_filters(rows, filters).where(F.col("country_code").isNotNull())
    per_code = balances_by(rows, ["country_code"])
    regions = country_dimension(book, period, countries).select("country_code", "region")
    out = with_pct_due(regional_balances(per_code, regions, []))
    out = out.select("region", "total_disbursed", "total_repaid", "total_due", "pct_due")
    return sort_by_measure(out, "total_disbursed", ["region"])


def exposure_by_region_history(spark: SparkSession, source) -> DataFrame:
    """end_of_period, region and the regional balances for every period T as if T
    were the latest. A code present at T has its earliest period at or before T,
    so one country dimension over all periods serves every T."""
    book = open_book(spark, source)
    current = C.current_rows(book)
    per_code = balances_by(current.where(F.col("country_code").isNotNull()),
                           ["end_of_period", "country_code"])
    countries = country_attributes(current) if book.countries is None else book.countries
    regions = countries.select("country_code", "region")
    out = with_pct_due(regional_balances(per_code, regions, ["end_of_period"]))
    return out.select("end_of_period", "region", "total_disbursed", "total_repaid", "total_due",
                      "pct_due").orderBy("end_of_period", F.col("total_disbursed").desc_nulls_last(),
                                         "region")


_PCT = sql_exact_ratio("total_due", "CASE WHEN total_disbursed = 0 THEN 1 ELSE total_disbursed END", 4)

# Expected-result SQL (DuckDB) of the exposure reports, over loan_snapshot and snapshot_batch.
EXPOSURE_BY_COUNTRY_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + f"""
SELECT country, country_code, total_disbursed, total_repaid, total_due, {_PCT} AS pct_due FROM (
    SELECT c.country, l.country_code, sum(l.disbursed_amount) AS total_disbursed,
           sum(l.repaid_to_bank + l.repaid_third_party) AS total_repaid,
           sum(l.borrowers_obligation) AS total_due
    FROM latest l LEFT JOIN countries c ON l.country_code = c.country_code
    WHERE l.country_code IS NOT NULL GROUP BY l.country_code, c.country)
"""
EXPOSURE_BY_GUARANTOR_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + f"""
SELECT guarantor, guarantor_country_code, total_disbursed, total_repaid, total_due, {_PCT} AS pct_due FROM (
    SELECT c.country AS guarantor, l.guarantor_country_code, sum(l.disbursed_amount) AS total_disbursed,
           sum(l.repaid_to_bank + l.repaid_third_party) AS total_repaid,
           sum(l.borrowers_obligation) AS total_due
    FROM latest l LEFT JOIN countries c ON l.guarantor_country_code = c.country_code
    WHERE l.guarantor_country_code IS NOT NULL GROUP BY l.guarantor_country_code, c.country)
"""
_REGION_SQL = """,
tagged AS (
    SELECT l.*, trim(c.region) AS spelling FROM {rows} l
    LEFT JOIN countries c ON l.country_code = c.country_code WHERE l.country_code IS NOT NULL
),
spellings AS (SELECT {by} lower(spelling) AS k, spelling, count(*) AS n FROM tagged GROUP BY ALL),
labels AS (SELECT {by} k, arg_min(spelling, (-n, spelling)) AS region FROM spellings GROUP BY ALL),
sums AS (
    SELECT {by} lower(spelling) AS k, sum(disbursed_amount) AS total_disbursed,
           sum(repaid_to_bank + repaid_third_party) AS total_repaid, sum(borrowers_obligation) AS total_due
    FROM tagged GROUP BY ALL
)
SELECT {by_s} labels.region, total_disbursed, total_repaid, total_due, {pct} AS pct_due
FROM sums JOIN labels ON {join_on} sums.k IS NOT DISTINCT FROM labels.k
"""
EXPOSURE_BY_REGION_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + _REGION_SQL.format(
    rows="latest", by="", by_s="", join_on="", pct=_PCT)
EXPOSURE_BY_REGION_HISTORY_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + _REGION_SQL.format(
    rows="cur", by="end_of_period,", by_s="sums.end_of_period,",
    join_on="sums.end_of_period = labels.end_of_period AND", pct=_PCT)


def concentration_by_country(spark: SparkSession, source, as_of=None,
                             filters: PortfolioFilters | None = None) -> DataFrame:
    """Single-country concentration of the latest snapshot: per borrower country its
    disbursed balance, its share of the total disbursed balance and the cumulative
    share in descending order of balance (ties by code), half up to 4 places.

    The rows are summed per code first, so the ranking window runs over one row
    per country."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    per_code = (apply_filters(rows, filters).where(F.col("country_code").isNotNull())
                .groupBy("country_code").agg(F.sum("disbursed_amount").alias("total_disbursed")))
    ordered = Window.orderBy(F.col("total_disbursed").desc_nulls_last(), F.col("country_code"))
    everything = Window.partitionBy()
    out = (per_code
           .withColumn("_total", F.sum("total_disbursed").over(everything))
           .withColumn("_running", F.sum("total_disbursed").over(
               ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("rank", F.row_number().over(ordered))
           .select("rank", "country_code", "total_disbursed",
                   ratio_of_sums("total_disbursed", "_total", 4).alias("share"),
                   ratio_of_sums("_running", "_total", 4).alias("cumulative_share")))
    return out.orderBy("rank")


CONCENTRATION_BY_COUNTRY_SQL = CURRENT_ROWS_SQL + """,
per_code AS (SELECT country_code, sum(disbursed_amount) AS total_disbursed FROM latest
             WHERE country_code IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_disbursed DESC NULLS LAST, country_code) AS rank,
                  sum(total_disbursed) OVER (ORDER BY total_disbursed DESC NULLS LAST, country_code
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
                  sum(total_disbursed) OVER () AS total
           FROM per_code)
SELECT rank, country_code, total_disbursed, """ + sql_exact_ratio("total_disbursed", "total", 4) + """ AS share,
       """ + sql_exact_ratio("running", "total", 4) + """ AS cumulative_share
FROM ranked
"""
