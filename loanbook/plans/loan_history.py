"""What happened to a single loan: the spans in which its identity stayed the same, and the
values that later loads changed for a period already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.functions.scalars import text_key
from loanbook.operators import current as C
from loanbook.operators.cleaning import header_layouts
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.plans.ingest import ingest_extracts
from loanbook.session import output_dir
from loanbook.sources.tables import open_book

#: Columns whose change starts a new span of a loan.
TRACKED_COLUMNS = ["borrower", "country_code", "guarantor_country_code", "project_id", "loan_type", "loan_status"]

COMPARED_COLUMNS = [c for c in S.SNAPSHOT_COLUMNS if c not in S.SNAPSHOT_KEY]


def _differs(before: Column, after: Column) -> Column:
    """Unequal, with NULL equal to NULL only."""
    return ~before.eqNullSafe(after)


def loan_validity_intervals(spark: SparkSession, source) -> DataFrame:
    """One row per loan and longest run of successive periods in which it has a current row
    and no tracked column changes: loan_number, valid_from, valid_to, periods, is_latest and
    the tracked columns as stored at valid_from.

    A period without the loan ends the run. Statuses compare ignoring case and edge spaces.
    A loan has one row per period, so no window holds more rows than there are periods."""
    rows = C.current_rows(open_book(spark, source)).select(*S.SNAPSHOT_KEY, *TRACKED_COLUMNS)
    # One row per period: bounded by the months of history, not by the loans.
    calendar = rows.select("end_of_period").distinct().select(
        "end_of_period", F.row_number().over(Window.orderBy("end_of_period")).alias("position"),
        F.max("end_of_period").over(Window.partitionBy()).alias("last_period"))
    by_loan = Window.partitionBy("loan_number").orderBy("end_of_period")
    identity = F.struct(*[text_key(c).alias(c) if c == "loan_status" else F.col(c) for c in TRACKED_COLUMNS])
    marked = rows.join(F.broadcast(calendar), "end_of_period").withColumn("identity", identity)
    starts = (_differs(F.lag("identity").over(by_loan), F.col("identity"))
              | _differs(F.lag("position").over(by_loan), F.col("position") - 1))
    runs = marked.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_loan))
    return runs.groupBy("loan_number", "run").agg(
        F.min("end_of_period").alias("valid_from"), F.max("end_of_period").alias("valid_to"),
        F.count(F.lit(1)).alias("periods"), F.max(F.col("end_of_period") == F.col("last_period")).alias("is_latest"),
        F.min_by(F.struct(*TRACKED_COLUMNS), "end_of_period").alias("first")).select(
            "loan_number", "valid_from", "valid_to", "periods", "is_latest", "first.*")


def value_changes(versions: DataFrame, order: list[str], origin: list[str]) -> DataFrame:
    """One row per version of a key and column whose value differs from the version before:
    the key, version (from 1 on), column_name, the origin columns, old_value, new_value.

    The versions of a key are few, since each comes from another load."""
    by_key = Window.partitionBy(*S.SNAPSHOT_KEY).orderBy(*order)
    numbered = versions.select(
        *S.SNAPSHOT_KEY, *origin, F.row_number().over(by_key).cast("long").alias("version"),
        F.struct(*COMPARED_COLUMNS).alias("new"), F.lag(F.struct(*COMPARED_COLUMNS)).over(by_key).alias("old"))
    changes = F.array(*[
        F.when(_differs(F.col(f"old.{c}"), F.col(f"new.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
            F.col(f"new.{c}").cast("string").alias("new_value"))) for c in COMPARED_COLUMNS])
    return numbered.where("version > 1").select(
        *S.SNAPSHOT_KEY, "version", *origin, F.inline(F.filter(changes, lambda c: c.isNotNull()))).select(
            *S.SNAPSHOT_KEY, "version", "column_name", *origin, "old_value", "new_value")


def restatement_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Every value that a later load or a delivered file changes for a loan and period that an
    earlier one brought: end_of_period, loan_number, version, column_name, batch_id or file_id
    of the later version, old_value, new_value (as text).

    Versions are the rows of finished batches, by the time they finished, and then the valid
    records of the delivery, by the time their file landed. Most keys have one version; a first
    pass over the keys alone finds the others, and only their rows are compared."""
    book = open_book(spark, source)
    delivery = book.delivery()
    staged = ingest_extracts(spark, delivery, out or output_dir(spark, "restatement_changes"))
    whole = header_layouts(delivery.files).where(
        F.col("header_ok") & (F.col("header_columns") == len(S.SNAPSHOT_COLUMNS))).select("file_id")
    files = delivery.files.select("file_id", F.col("landed_at").alias("at")).join(whole, "file_id")
    finished = C.finished_batches(book.batches).withColumnRenamed("finished_at", "at")
    loaded = book.snapshot.join(finished, "batch_id").select(
        *S.SNAPSHOT_COLUMNS, "batch_id", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("line_no"), "at")
    delivered = staged.join(files, "file_id").select(
        *S.SNAPSHOT_COLUMNS, F.lit(None).cast("long").alias("batch_id"), "file_id", "line_no", "at")
    # Copies of a row in one batch are one version.
    source_of = F.struct("batch_id", "file_id", "line_no")
    repeated = loaded.unionByName(delivered).groupBy(*S.SNAPSHOT_KEY).agg(
        F.min(source_of).alias("first"), F.max(source_of).alias("last")).where("first != last").select(*S.SNAPSHOT_KEY)
    versions = loaded.join(repeated, S.SNAPSHOT_KEY, "left_semi").dropDuplicates([*S.SNAPSHOT_KEY, "batch_id"]).unionByName(
        delivered.join(repeated, S.SNAPSHOT_KEY, "left_semi"))
    # Loads, which have a batch_id, come before the delivery.
    order = [F.col("batch_id").isNull(), "at", "batch_id", "file_id", "line_no"]
    return value_changes(versions, order, ["batch_id", "file_id"])


# Expected-result SQL (DuckDB) of the spans, over loan_snapshot and snapshot_batch.
LOAN_VALIDITY_INTERVALS_SQL = CURRENT_ROWS_SQL + """,
p AS (SELECT end_of_period, row_number() OVER (ORDER BY end_of_period) AS n FROM (SELECT DISTINCT end_of_period FROM cur)),
-- Successive periods with the same values differ from their own numbering by a constant.
r AS (SELECT cur.*, lower(trim(loan_status)) AS status, p.n - row_number() OVER (
          PARTITION BY loan_number, borrower, country_code, guarantor_country_code, project_id, loan_type,
                       lower(trim(loan_status)) ORDER BY cur.end_of_period) AS run
      FROM cur JOIN p ON cur.end_of_period = p.end_of_period)
SELECT loan_number, min(end_of_period) AS valid_from, max(end_of_period) AS valid_to, count(*) AS periods,
       max(end_of_period) = (SELECT max(end_of_period) FROM cur) AS is_latest, borrower, country_code,
       guarantor_country_code, project_id, loan_type, first(loan_status ORDER BY end_of_period) AS loan_status
FROM r GROUP BY loan_number, borrower, country_code, guarantor_country_code, project_id, loan_type, status, run
"""
