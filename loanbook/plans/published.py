"""Looking back and ahead: the headline figures as each past load left them, and the
repayments that the latest snapshot leads to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.operators import current as C
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.sources.tables import open_book

#: The published sums: amount and type.
FIGURES = {
    "total_disbursed": ("disbursed_amount", "decimal(22,2)"),
    "total_repaid": ("repaid_to_bank + repaid_third_party", "decimal(23,2)"),
    "total_due": ("borrowers_obligation", "decimal(22,2)"),
}


def published_figures(spark: SparkSession, source) -> DataFrame:
    """One row per finished load, in the order they finished: batch_id, finished_at,
    latest_period, total_loans, total_disbursed, total_repaid, total_due, all as they stood
    right after it.

    A row adds its amounts when its load finishes and takes back those of the row that it
    replaces. These changes are summed per period and load, so the history is resolved once
    and not once for each load; what stands after a load is the running total of the changes
    to the period that was the latest then."""
    book = open_book(spark, source)
    # One row per load.
    loads = C.finished_batches(book.batches).withColumn(
        "load", F.row_number().over(Window.orderBy("finished_at", "batch_id")))
    counted = {"loans": F.lit(1)}
    for name, (amount, _) in FIGURES.items():
        counted |= {name: F.coalesce(F.expr(amount), F.lit(0)).cast("decimal(23,2)"), f"n_{name}": F.expr(amount).isNotNull().cast("int")}
    by_key = Window.partitionBy(*S.SNAPSHOT_KEY).orderBy("load")
    rows = (book.snapshot.join(loads.select("batch_id", "load"), "batch_id")
            .select(*S.SNAPSHOT_KEY, "load", *[c.alias(name) for name, c in counted.items()])
            # Copies of a row in one load are one row.
            .dropDuplicates([*S.SNAPSHOT_KEY, "load"]))
    changes = rows.select("end_of_period", "load", *[
        (F.col(c) - F.coalesce(F.lag(c).over(by_key), F.lit(0))).alias(c) for c in counted])
    changes = changes.groupBy("end_of_period", "load").agg(*[F.sum(c).alias(c) for c in counted])
    brought = changes.groupBy("load").agg(F.max("end_of_period").alias("brought"))
    so_far = loads.join(brought, "load", "left").withColumn("end_of_period", F.max("brought").over(Window.orderBy("load")))
    asked = so_far.select("end_of_period", "load", *[F.lit(0).alias(c) for c in counted], "batch_id", "finished_at")
    standing = Window.partitionBy("end_of_period").orderBy("load")
    totals = changes.unionByName(asked, allowMissingColumns=True).select(
        "end_of_period", "load", "batch_id", "finished_at", *[F.sum(c).over(standing).alias(c) for c in counted])
    return totals.where("batch_id IS NOT NULL").orderBy("load").select(
        "batch_id", "finished_at", F.col("end_of_period").alias("latest_period"), F.col("loans").cast("long").alias("total_loans"),
        *[F.when(F.col(f"n_{name}") > 0, F.col(name)).cast(kind).alias(name) for name, (_, kind) in FIGURES.items()])


def _first_of_month(date: Column) -> Column:
    return F.trunc(date, "month")


def repayment_forecast(spark: SparkSession, source, as_of=None) -> DataFrame:
    """country_code, month, loans, expected_repayment: what the loans at E still owe (to the
    bank and to third parties), spread over their remaining months in equal instalments.

    Instalments run monthly from the first to the last repayment date, from the month after E
    at the earliest, are cut to whole cents, and the last one takes the rest. A loan without a
    last repayment date stands under a NULL month. Loans with the same country and months are
    summed before they are spread, so the rows to spread are few."""
    rows, period = C.latest_rows(open_book(spark, source), as_of)
    owed = F.col("due_to_bank") + F.col("due_third_party")
    after = F.add_months(_first_of_month(F.lit(period).cast("date")), 1)
    last = F.when(F.col("last_repayment_date").isNotNull(), F.greatest(_first_of_month(F.col("last_repayment_date")), after))
    plans = rows.where(owed > 0).select(
        "country_code", owed.alias("owed"), last.alias("last"),
        F.when(last.isNotNull(), F.least(last, F.greatest(_first_of_month(F.col("first_repayment_date")), after))).alias("first"))
    months = F.coalesce(F.months_between("last", "first").cast("int") + 1, F.lit(1))
    instalment = (F.floor(F.col("owed") * 100 / months) / 100).cast("decimal(13,2)")
    plans = plans.withColumns({"months": months, "instalment": instalment}).groupBy("country_code", "first", "last").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("instalment").alias("instalment"),
        F.sum(F.col("owed") - F.col("instalment") * (F.col("months") - 1)).alias("rest"))
    calendar = F.when(F.col("last").isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    spread = plans.select("*", F.explode(calendar).alias("month"))
    due = F.when(F.col("month").eqNullSafe(F.col("last")), F.col("rest")).otherwise(F.col("instalment"))
    return spread.groupBy("country_code", "month").agg(
        F.sum("loans").alias("loans"), F.sum(due).cast("decimal(23,2)").alias("expected_repayment")).orderBy("country_code", "month")


# Expected-result SQL (DuckDB), over loan_snapshot and snapshot_batch.
PUBLISHED_FIGURES_SQL = """
WITH loads AS (SELECT batch_id, finished_at, row_number() OVER (ORDER BY finished_at, batch_id) AS n
               FROM snapshot_batch WHERE finished_at IS NOT NULL),
known AS (SELECT l.n AS after_load, s.*, row_number() OVER (
              PARTITION BY l.n, s.end_of_period, s.loan_number ORDER BY b.n DESC) AS version
          FROM loads l JOIN loads b ON b.n <= l.n JOIN loan_snapshot s ON s.batch_id = b.batch_id),
latest AS (SELECT after_load, max(end_of_period) AS latest_period FROM known GROUP BY 1)
SELECT l.batch_id, l.finished_at, t.latest_period, count(k.loan_number) AS total_loans,
       sum(disbursed_amount) AS total_disbursed, sum(repaid_to_bank + repaid_third_party) AS total_repaid,
       sum(borrowers_obligation) AS total_due
FROM loads l LEFT JOIN latest t ON t.after_load = l.n
LEFT JOIN known k ON k.after_load = l.n AND k.end_of_period = t.latest_period AND k.version = 1
GROUP BY ALL
"""
REPAYMENT_FORECAST_SQL = CURRENT_ROWS_SQL + """,
-- Months are counted from the year 0, and money in cents.
o AS (SELECT loan_number, country_code, CAST((due_to_bank + due_third_party) * 100 AS BIGINT) AS owed,
             year(end_of_period) * 12 + month(end_of_period) AS after_latest,
             year(first_repayment_date) * 12 + month(first_repayment_date) - 1 AS f,
             year(last_repayment_date) * 12 + month(last_repayment_date) - 1 AS l
      FROM latest WHERE due_to_bank + due_third_party > 0),
p AS (SELECT *, CASE WHEN l IS NOT NULL THEN greatest(l, after_latest) END AS final,
             greatest(coalesce(f, after_latest), after_latest) AS start FROM o),
i AS (SELECT country_code, owed, final, final - least(start, final) + 1 AS n,
             unnest(CASE WHEN final IS NULL THEN [NULL] ELSE range(least(start, final), final + 1) END) AS m FROM p)
SELECT country_code, CASE WHEN m IS NOT NULL THEN make_date(m // 12, m % 12 + 1, 1) END AS month, count(*) AS loans,
       CAST(sum(CASE WHEN m IS NULL THEN owed WHEN m = final THEN owed - (n - 1) * (owed // n) ELSE owed // n END) AS DECIMAL(23,0))
           * 0.01 AS expected_repayment
FROM i GROUP BY ALL
"""
