"""Jobs over the whole snapshot history: the resolved current rows, month-on-month
flows, status transitions, renames, and the state of the loads themselves.

Per-loan comparisons across periods use a window partitioned by loan number (a
loan has at most one current row per period, so no partition grows beyond the
number of periods). Load audits aggregate narrow key columns with map-side
combining before they shuffle, so exact copies of one key, however many,
collapse before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schema as S
from loanbook.functions.scalars import exact_ratio, text_key, year_of
from loanbook.operators import current as C
from loanbook.operators.current import CURRENT_ROWS_SQL, sql_exact_ratio
from loanbook.session import output_dir
from loanbook.sources.tables import open_book

SUM23 = T.DecimalType(23, 2)


def write_partitioned_by_period(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet partitioned by end_of_period. The rebalance hint lets adaptive execution
    split a large period into several files and merge small ones, instead of one
    task per period or one file per task and period. Overwrites replace only the
    periods written (dynamic partition overwrite)."""
    (df.hint("rebalance", "end_of_period").write
     .option("partitionOverwriteMode", "dynamic")
     .mode(mode).partitionBy("end_of_period").parquet(path))


def read_partitioned_by_period(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def current_snapshot_rows(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """The history resolved to one current version per loan and period (33 columns
    as stored and the winning batch_id), written partitioned by end_of_period and
    read back from there."""
    rows = C.current_rows(open_book(spark, source))
    path = out or output_dir(spark, "current_snapshot_rows")
    write_partitioned_by_period(rows, path)
    return read_partitioned_by_period(spark, path, S.HISTORY_SCHEMA)


def monthly_flows_by_country(spark: SparkSession, source) -> DataFrame:
    """Per borrower country and period: loans, and the new disbursements and
    repayments as each loan's change in balance since its previous period (its
    first row counts the whole balance; a NULL on either side adds nothing)."""
    rows = C.current_rows(open_book(spark, source)).select(
        "end_of_period", "loan_number", "country_code", "disbursed_amount", "repaid_to_bank")
    w = Window.partitionBy("loan_number").orderBy("end_of_period")
    has_previous = F.lag("end_of_period").over(w).isNotNull()

    def flow(column: str):
        return F.when(has_previous, F.col(column) - F.lag(column).over(w)).otherwise(F.col(column))

    flows = rows.select("end_of_period", "country_code",
                        flow("disbursed_amount").alias("d"), flow("repaid_to_bank").alias("r"))
    out = flows.where(F.col("country_code").isNotNull()).groupBy("end_of_period", "country_code").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("d"), F.lit(0)).cast(SUM23).alias("disbursed_flow"),
        F.coalesce(F.sum("r"), F.lit(0)).cast(SUM23).alias("repaid_flow"))
    return out.orderBy("end_of_period", "country_code")


def status_transitions(spark: SparkSession, source) -> DataFrame:
    """Counts of (previous status, status) pairs of loans present in a period and in
    the period immediately before it among all periods; statuses compared trimmed
    and in lower case.

    A loan's previous current row is the one at the global previous period exactly
    when its period is that one, so one window over the loan replaces a self-join.
    """
    rows = C.current_rows(open_book(spark, source)).select(
        "end_of_period", "loan_number", text_key("loan_status").alias("status"))
    periods = rows.select("end_of_period").distinct().withColumn(
        "previous_period", F.lag("end_of_period").over(Window.orderBy("end_of_period")))
    w = Window.partitionBy("loan_number").orderBy("end_of_period")
    paired = (rows.withColumn("prev_eop", F.lag("end_of_period").over(w))
              .withColumn("from_status", F.lag("status").over(w))
              # One row per period: bounded by the months of history, not by the loans.
              .join(F.broadcast(periods), "end_of_period")
              .where(F.col("prev_eop") == F.col("previous_period")))
    return (paired.groupBy("end_of_period", "from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("loans"))
            .orderBy("end_of_period", "from_status", "to_status"))


def _days(c: str):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def name_changes(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per key with more than one distinct name: first_name (earliest period,
    smallest), latest_name (greatest period, smallest), names, first_changed."""
    seen = rows.select(key, "end_of_period", name).where(
        F.col(key).isNotNull() & F.col(name).isNotNull()).distinct()
    summary = seen.groupBy(key).agg(
        F.count_distinct(name).alias("names"),
        F.min(F.struct("end_of_period", name))[name].alias("first_name"),
        F.min(F.struct((-_days("end_of_period")).alias("neg_day"), F.col(name)))[name].alias("latest_name"))
    changed = summary.where(F.col("names") > 1)
    first_changed = (seen.join(changed.select(key, "first_name"), key)
                     .where(F.col(name) != F.col("first_name"))
                     .groupBy(key).agg(F.min("end_of_period").alias("first_changed")))
    return changed.join(first_changed, key, "left")


def project_renames(spark: SparkSession, source) -> DataFrame:
    """project_id, first_name (the name the project dimension keeps), latest_name,
    names: projects whose name changed across snapshots."""
    rows = C.current_rows(open_book(spark, source))
    return (name_changes(rows, "project_id", "project_name")
            .select("project_id", "first_name", "latest_name", "names").orderBy("project_id"))


def country_renames(spark: SparkSession, source) -> DataFrame:
    """country_code, first_name, latest_name, first_changed: borrower country codes
    whose country name changed across snapshots."""
    rows = C.current_rows(open_book(spark, source))
    return (name_changes(rows, "country_code", "country")
            .select("country_code", "first_name", "latest_name", "first_changed").orderBy("country_code"))


def snapshot_load_status(spark: SparkSession, source) -> DataFrame:
    """Per period loaded by any batch: batches, stopped batches, current loans, the
    last finish time and whether the first load started more than 31 days late.

    A key has a current row exactly when some row of it belongs to a finished
    batch, so counting current loans needs a distinct count, not the resolution."""
    book = open_book(spark, source)
    batches = book.batches
    per_period = batches.groupBy("end_of_period").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("finished_at").isNull(), F.lit(1))).alias("stopped"),
        F.max("finished_at").alias("last_finished_at"),
        F.min("started_at").alias("first_started_at"))
    loans = (book.snapshot.select("end_of_period", "loan_number", "batch_id")
             .join(C.finished_batches(batches).select("batch_id"), "batch_id", "left_semi")
             .groupBy("end_of_period").agg(F.count_distinct("loan_number").alias("loans")))
    late_after = F.date_add("end_of_period", 31).cast(T.TimestampNTZType())
    out = per_period.join(loans, "end_of_period", "left").select(
        "end_of_period", "batches", "stopped",
        F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
        "last_finished_at",
        (F.col("first_started_at") > late_after).alias("late"))
    return out.orderBy("end_of_period")


def resume_interrupted_loads(spark: SparkSession, source) -> DataFrame:
    """Per load batch that stopped part-way: rows and distinct keys it appended, how
    many of those keys a batch of the same period reloaded after it started, and
    whether the period needs a rerun."""
    book = open_book(spark, source)
    stopped = book.batches.where(F.col("finished_at").isNull()).select(
        "batch_id", F.col("end_of_period").alias("batch_period"), "started_at")
    appended = book.snapshot.select("batch_id", "end_of_period", "loan_number").join(stopped, "batch_id")
    counts = appended.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_appended"),
        F.count_distinct("end_of_period", "loan_number").alias("keys_appended"))
    keys = appended.select("batch_id", "batch_period", "started_at", "end_of_period", "loan_number").distinct()
    finished = book.batches.where(F.col("finished_at").isNotNull()).select(
        F.col("batch_id").alias("reload_batch"), F.col("end_of_period").alias("batch_period"),
        "finished_at")
    # Only periods with a stopped batch can hold reloads; the period list is one
    # row per stopped batch.
    reload_rows = (book.snapshot.select(F.col("batch_id").alias("reload_batch"), "end_of_period",
                                        "loan_number")
                   .join(finished, "reload_batch")
                   .join(F.broadcast(stopped.select("batch_period").distinct()), "batch_period", "left_semi")
                   # The last reload of a key decides; its other copies needn't be joined.
                   .groupBy("batch_period", "end_of_period", "loan_number")
                   .agg(F.max("finished_at").alias("finished_at")))
    reloaded = (keys.join(reload_rows, ["batch_period", "end_of_period", "loan_number"])
                .where(F.col("finished_at") > F.col("started_at"))
                .select("batch_id", "end_of_period", "loan_number").distinct()
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("keys_reloaded")))
    out = (stopped.join(counts, "batch_id", "left").join(reloaded, "batch_id", "left")
           .select("batch_id", F.col("batch_period").alias("end_of_period"),
                   F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended"),
                   F.coalesce("keys_appended", F.lit(0)).cast("long").alias("keys_appended"),
                   F.coalesce("keys_reloaded", F.lit(0)).cast("long").alias("keys_reloaded")))
    out = out.withColumn("needs_rerun", (F.col("keys_reloaded") < F.col("keys_appended"))
                         | (F.col("keys_appended") == 0))
    return out.orderBy("batch_id")


def repeated_rows_by_batch(spark: SparkSession, source) -> DataFrame:
    """Per batch of the history: its rows, how many are exact repeats, and how many
    of its keys also occur in another batch (finished or not).

    Rows of one batch with the same key are copies, so distinct rows of a batch are
    its distinct keys; copies collapse in the map-side aggregate before any shuffle.
    """
    snapshot = open_book(spark, source).snapshot
    per_key = snapshot.groupBy("end_of_period", "loan_number", "batch_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_key.withColumn(
        "batches", F.count(F.lit(1)).over(Window.partitionBy("end_of_period", "loan_number")))
    out = per_key.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(F.col("batches") > 1, F.lit(1))).alias("keys_elsewhere"))
    return out.orderBy("batch_id")


# Expected-result SQL (DuckDB) of the history jobs, over loan_snapshot and snapshot_batch.
CURRENT_SNAPSHOT_ROWS_SQL = CURRENT_ROWS_SQL + "SELECT * FROM cur"
MONTHLY_FLOWS_BY_COUNTRY_SQL = CURRENT_ROWS_SQL + """,
f AS (
    SELECT end_of_period, country_code,
           CASE WHEN lag(end_of_period) OVER w IS NULL THEN disbursed_amount
                ELSE disbursed_amount - lag(disbursed_amount) OVER w END AS d,
           CASE WHEN lag(end_of_period) OVER w IS NULL THEN repaid_to_bank
                ELSE repaid_to_bank - lag(repaid_to_bank) OVER w END AS r
    FROM cur WINDOW w AS (PARTITION BY loan_number ORDER BY end_of_period)
)
SELECT end_of_period, country_code, count(*) AS loans,
       CAST(coalesce(sum(d), 0) AS DECIMAL(23,2)) AS disbursed_flow,
       CAST(coalesce(sum(r), 0) AS DECIMAL(23,2)) AS repaid_flow
FROM f WHERE country_code IS NOT NULL GROUP BY 1, 2
"""
STATUS_TRANSITIONS_SQL = CURRENT_ROWS_SQL + """,
p AS (SELECT end_of_period, lag(end_of_period) OVER (ORDER BY end_of_period) AS prev
      FROM (SELECT DISTINCT end_of_period FROM cur))
SELECT c.end_of_period, lower(trim(b.loan_status)) AS from_status, lower(trim(c.loan_status)) AS to_status,
       count(*) AS loans
FROM cur c JOIN p ON c.end_of_period = p.end_of_period
JOIN cur b ON b.loan_number = c.loan_number AND b.end_of_period = p.prev
GROUP BY 1, 2, 3
"""
_RENAMES_SQL = CURRENT_ROWS_SQL + """,
seen AS (SELECT DISTINCT {key} AS k, end_of_period, {name} AS n FROM cur
         WHERE {key} IS NOT NULL AND {name} IS NOT NULL),
s AS (SELECT k, count(DISTINCT n) AS names, arg_min(n, (end_of_period, n)) AS first_name,
             arg_min(n, (-(end_of_period - DATE '1970-01-01'), n)) AS latest_name
      FROM seen GROUP BY k HAVING count(DISTINCT n) > 1),
fc AS (SELECT seen.k, min(end_of_period) AS first_changed FROM seen JOIN s ON seen.k = s.k
       WHERE seen.n <> s.first_name GROUP BY seen.k)
"""
PROJECT_RENAMES_SQL = _RENAMES_SQL.format(key="project_id", name="project_name") + (
    "SELECT k AS project_id, first_name, latest_name, names FROM s")
COUNTRY_RENAMES_SQL = _RENAMES_SQL.format(key="country_code", name="country") + (
    "SELECT s.k AS country_code, first_name, latest_name, first_changed FROM s LEFT JOIN fc ON s.k = fc.k")
SNAPSHOT_LOAD_STATUS_SQL = """
WITH b AS (
    SELECT end_of_period, count(*) AS batches, count(*) FILTER (WHERE finished_at IS NULL) AS stopped,
           max(finished_at) AS last_finished_at, min(started_at) AS first_started
    FROM snapshot_batch GROUP BY 1
),
l AS (
    SELECT s.end_of_period, count(DISTINCT s.loan_number) AS loans
    FROM loan_snapshot s JOIN snapshot_batch x ON s.batch_id = x.batch_id
    WHERE x.finished_at IS NOT NULL GROUP BY 1
)
SELECT b.end_of_period, batches, stopped, coalesce(loans, 0) AS loans, last_finished_at,
       first_started > CAST(b.end_of_period + 31 AS TIMESTAMP) AS late
FROM b LEFT JOIN l ON b.end_of_period = l.end_of_period
"""
RESUME_INTERRUPTED_LOADS_SQL = """
WITH st AS (SELECT batch_id, end_of_period AS bp, started_at FROM snapshot_batch WHERE finished_at IS NULL),
rows AS (SELECT s.batch_id, s.end_of_period, s.loan_number FROM loan_snapshot s JOIN st USING (batch_id)),
cnt AS (SELECT batch_id, count(*) AS rows_appended,
               count(DISTINCT (end_of_period, loan_number)) AS keys_appended FROM rows GROUP BY 1),
rel AS (
    SELECT k.batch_id, count(*) AS keys_reloaded FROM (SELECT DISTINCT * FROM rows) k
    JOIN st ON k.batch_id = st.batch_id
    WHERE EXISTS (SELECT 1 FROM loan_snapshot s2 JOIN snapshot_batch b2 ON s2.batch_id = b2.batch_id
                  WHERE b2.finished_at IS NOT NULL AND b2.end_of_period = st.bp
                    AND b2.finished_at > st.started_at
                    AND s2.end_of_period = k.end_of_period AND s2.loan_number = k.loan_number)
    GROUP BY 1
)
SELECT st.batch_id, st.bp AS end_of_period, coalesce(rows_appended, 0) AS rows_appended,
       coalesce(keys_appended, 0) AS keys_appended, coalesce(keys_reloaded, 0) AS keys_reloaded,
       coalesce(keys_reloaded, 0) < coalesce(keys_appended, 0) OR coalesce(keys_appended, 0) = 0 AS needs_rerun
FROM st LEFT JOIN cnt USING (batch_id) LEFT JOIN rel USING (batch_id)
"""
REPEATED_ROWS_BY_BATCH_SQL = """
WITH r AS (SELECT batch_id, count(*) AS rows, count(*) - (SELECT count(*) FROM (
               SELECT DISTINCT * FROM loan_snapshot x WHERE x.batch_id = s.batch_id)) AS repeated
           FROM loan_snapshot s GROUP BY batch_id),
k AS (SELECT DISTINCT batch_id, end_of_period, loan_number FROM loan_snapshot),
m AS (SELECT end_of_period, loan_number FROM k GROUP BY 1, 2 HAVING count(*) > 1)
SELECT r.batch_id, r.rows, r.repeated,
       (SELECT count(*) FROM k JOIN m USING (end_of_period, loan_number) WHERE k.batch_id = r.batch_id)
           AS keys_elsewhere
FROM r
"""


def vintage_repayment_curve(spark: SparkSession, source) -> DataFrame:
    """Repayment speed by vintage: per period and year of board approval, the loans,
    the disbursed and repaid-to-bank balances and the repaid share of the disbursed
    balance (half up to 4 places; NULL when nothing is disbursed). One aggregate over
    the current rows of every period."""
    rows = C.current_rows(open_book(spark, source))
    out = rows.groupBy("end_of_period", year_of("board_approval_date").alias("year_approval")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("disbursed_amount").alias("total_disbursed"),
        F.sum("repaid_to_bank").alias("total_repaid"))
    out = out.withColumn("repaid_share", exact_ratio("total_repaid", "total_disbursed", 4))
    return out.orderBy("end_of_period", F.col("year_approval").asc_nulls_first())


VINTAGE_REPAYMENT_CURVE_SQL = CURRENT_ROWS_SQL + """,
v AS (SELECT end_of_period, CAST(year(board_approval_date) AS INTEGER) AS year_approval, count(*) AS loans,
             sum(disbursed_amount) AS total_disbursed, sum(repaid_to_bank) AS total_repaid
      FROM cur GROUP BY 1, 2)
SELECT end_of_period, year_approval, loans, total_disbursed, total_repaid, """ + sql_exact_ratio(
    "total_repaid", "total_disbursed", 4) + """ AS repaid_share FROM v
"""
