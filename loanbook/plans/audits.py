"""Integrity checks of the warehouse rules over current snapshot rows.

Parquet tables enforce no keys, NOT NULL rules or column widths, so each rule is
a job that returns the rows breaking it (empty when the data is clean). Each
check is a narrow projection or a join on keys; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.operators import current as C
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.operators.dimensions import project_names
from loanbook.session import output_dir
from loanbook.sources.tables import open_book


def check_not_null(rows: DataFrame, columns: list[str]) -> DataFrame:
    """end_of_period, loan_number, column_name: one row per row and NULL required column."""
    flagged = rows.select(*S.SNAPSHOT_KEY, F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in columns])).alias("column_name"))
    return flagged.where(F.col("column_name").isNotNull())


def check_required_columns(spark: SparkSession, source, quarantine: str | None = None) -> DataFrame:
    """Current rows breaking the NOT NULL rules (country_code, project_id,
    disbursed_amount, board_approval_date), one row per row and column. The
    violating rows themselves are written, whole, to ``quarantine`` (a new folder
    under the checkpoint folder by default) so they can be fixed and reloaded."""
    rows = C.current_rows(open_book(spark, source))
    violations = check_not_null(rows, S.REQUIRED_COLUMNS)
    path = quarantine or output_dir(spark, "check_required_columns")
    rows.join(violations.select(*S.SNAPSHOT_KEY).distinct(), S.SNAPSHOT_KEY, "left_semi") \
        .write.mode("overwrite").parquet(path)
    return violations.orderBy(*S.SNAPSHOT_KEY, "column_name")


def check_column_limits(spark: SparkSession, source) -> DataFrame:
    """end_of_period, loan_number, column_name, length: current text values longer
    than their warehouse column (length in characters; NULL never violates)."""
    rows = C.current_rows(open_book(spark, source))
    flagged = rows.select(*S.SNAPSHOT_KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"), F.lit(S.text_width(c)).alias("width"))
        for c in S.TEXT_COLUMNS])))
    return (flagged.where(F.col("length") > F.col("width"))
            .select(*S.SNAPSHOT_KEY, "column_name", F.col("length").cast("int").alias("length"))
            .orderBy(*S.SNAPSHOT_KEY, "column_name"))


def check_obligation_identity(spark: SparkSession, source) -> DataFrame:
    """end_of_period, loan_number, difference: current rows whose obligation differs
    from due to the bank + due to third parties + exchange adjustment (all four
    present); difference = obligation minus that sum, exact."""
    rows = C.current_rows(open_book(spark, source))
    parts = ["borrowers_obligation", "due_to_bank", "due_third_party", "exchange_adjustment"]
    expected = F.col("due_to_bank") + F.col("due_third_party") + F.col("exchange_adjustment")
    present = F.lit(True)
    for c in parts:
        present = present & F.col(c).isNotNull()
    out = rows.where(present).select(
        *S.SNAPSHOT_KEY, (F.col("borrowers_obligation") - expected).cast("decimal(15,2)").alias("difference"))
    return out.where(F.col("difference") != 0).orderBy(*S.SNAPSHOT_KEY)


def foreign_key_violations(loans: DataFrame, money: DataFrame, dates: DataFrame, thirdparty: DataFrame,
                           projects: DataFrame, countries: DataFrame) -> DataFrame:
    """end_of_period, loan_number, violation: loans without a money, dates or
    third-party row for their key, or whose project, country or (non-NULL)
    guarantor country is missing from the dimensions.

    The loans are joined to the ids that the dimensions lack, usually few or none, and
    not to the dimensions, so a project or country with many loans costs no more."""
    key = S.SNAPSHOT_KEY

    def without_row(table: DataFrame, violation: str) -> DataFrame:
        return loans.join(table.select(*key), key, "left_anti").select(*key, F.lit(violation).alias("violation"))

    def orphans(rows: DataFrame, column: str, known: DataFrame, violation: str) -> DataFrame:
        missing = rows.select(F.col(column).alias("_id")).distinct().join(
            known.toDF("_id"), "_id", "left_anti")
        return rows.join(missing, F.col(column).eqNullSafe(F.col("_id")), "left_semi").select(
            *key, F.lit(violation).alias("violation"))

    codes = countries.select("country_code")
    checks = [
        without_row(money, "no money row"),
        without_row(dates, "no dates row"),
        without_row(thirdparty, "no third-party row"),
        orphans(loans, "project_id", projects.select("project_id"), "project not in projects"),
        orphans(loans, "country_code", codes, "country not in countries"),
        orphans(loans.where(F.col("guarantor_country_code").isNotNull()), "guarantor_country_code", codes,
                "guarantor country not in countries"),
    ]
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out


def restricted_deletes(rows: DataFrame, doomed: DataFrame) -> DataFrame:
    """project_id, loans: the projects of ``doomed`` (a project_id column) still
    referenced by current rows, with how many rows reference each."""
    referenced = rows.groupBy("project_id").agg(F.count(F.lit(1)).alias("loans"))
    return referenced.join(doomed.select("project_id").distinct(), "project_id", "left_semi")


def check_restricted_delete(spark: SparkSession, source, doomed: DataFrame | None = None) -> DataFrame:
    """Before deleting or re-keying projects, the ones still referenced by loans. By
    default the candidates are every project of the project dimension."""
    rows = C.current_rows(open_book(spark, source))
    if doomed is None:
        doomed = project_names(rows)
    return restricted_deletes(rows, doomed).orderBy("project_id")


# Expected-result SQL (DuckDB) of the checks, over loan_snapshot and snapshot_batch.
CHECK_REQUIRED_COLUMNS_SQL = CURRENT_ROWS_SQL + " " + " UNION ALL ".join(
    f"SELECT end_of_period, loan_number, '{c}' AS column_name FROM cur WHERE {c} IS NULL"
    for c in S.REQUIRED_COLUMNS)
CHECK_COLUMN_LIMITS_SQL = CURRENT_ROWS_SQL + " " + " UNION ALL ".join(
    f"SELECT end_of_period, loan_number, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
    f"FROM cur WHERE length({c}) > {S.text_width(c)}" for c in S.TEXT_COLUMNS)
CHECK_OBLIGATION_IDENTITY_SQL = CURRENT_ROWS_SQL + """
SELECT end_of_period, loan_number,
       CAST(borrowers_obligation - (due_to_bank + due_third_party + exchange_adjustment) AS DECIMAL(15,2))
           AS difference
FROM cur
WHERE borrowers_obligation IS NOT NULL AND due_to_bank IS NOT NULL AND due_third_party IS NOT NULL
  AND exchange_adjustment IS NOT NULL
  AND borrowers_obligation <> due_to_bank + due_third_party + exchange_adjustment
"""


def check_primary_key(batch: DataFrame, existing: DataFrame | None = None,
                      keys: tuple[str, ...] = tuple(S.SNAPSHOT_KEY)) -> DataFrame:
    """Keys repeated inside ``batch`` (with how often) or already in ``existing``
    (``stored`` true). Empty when the batch may be appended."""
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    if existing is None:
        return counts.where(F.col("rows") > 1).withColumn("stored", F.lit(False))
    stored = existing.select(*keys).distinct().withColumn("stored", F.lit(True))
    out = counts.join(stored, list(keys), "left").withColumn("stored", F.coalesce("stored", F.lit(False)))
    return out.where((F.col("rows") > 1) | F.col("stored"))
