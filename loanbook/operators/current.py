"""Resolving the appended snapshot history into current rows.

Past loads append rows per load batch. A batch that never finished does not
count; among the finished batches that loaded the same (end_of_period,
loan_number), the one that finished last wins, ties going to the greater
batch id. Exact repeats inside a batch are copies, so any one of them stands
for the batch.

The resolution is a window over the snapshot key. Spark plans it as a partial
per-key limit before the shuffle (copies and repeats collapse map-side, so a
hot key cannot swamp one task), then the final pick after it. A filter on
``end_of_period`` commutes with the resolution, and Catalyst pushes it below
the window into the Parquet scan; that is how the latest-snapshot reports read
one period instead of the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.session import output_dir
from loanbook.sources.tables import LoanBook

_RANK = "_version_rank"


def finished_batches(batches: DataFrame) -> DataFrame:
    """batch_id and finished_at of the load batches that finished."""
    return batches.where(F.col("finished_at").isNotNull()).select("batch_id", "finished_at")


def resolve(snapshot: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per (end_of_period, loan_number) of ``snapshot``: the row of the
    finished batch that finished last, ties to the greater batch_id."""
    # The batch table has one row per load; the planner broadcasts it when its
    # estimated size is under the broadcast threshold and shuffles otherwise.
    rows = snapshot.join(finished_batches(batches), "batch_id")
    w = Window.partitionBy(*S.SNAPSHOT_KEY).orderBy(F.desc("finished_at"), F.desc("batch_id"))
    rows = rows.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1)
    return rows.select(*S.SNAPSHOT_COLUMNS, "batch_id")


def current_rows(book: LoanBook, period_filter: Column | None = None) -> DataFrame:
    """One row per (end_of_period, loan_number): the 33 columns as stored and the
    winning batch_id.

    ``period_filter`` is an optional predicate on ``end_of_period`` applied before
    the resolution (it commutes with it and prunes the scan).
    """
    snapshot = book.snapshot
    if period_filter is not None:
        snapshot = snapshot.where(period_filter)
    if book.resolved:
        return snapshot.select(*S.SNAPSHOT_COLUMNS, "batch_id")
    return resolve(snapshot, book.batches)


def loaded_rows(book: LoanBook) -> DataFrame:
    """Snapshot rows of finished batches. A key has a current row exactly when one of
    its rows is here, so key-existence questions need no resolution."""
    if book.resolved:
        return book.snapshot
    return book.snapshot.join(finished_batches(book.batches).select("batch_id"), "batch_id", "left_semi")


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_period(book: LoanBook, as_of=None) -> dt.date | None:
    """E: the greatest end_of_period of current rows (at or before ``as_of`` when given).

    A key is current in some version exactly when one of its rows belongs to a
    finished batch, so E needs only the period and batch columns, aggregated
    map-side; it is returned to the Spark driver as a scalar so later filters on it
    become literals that reach the Parquet scan.
    """
    rows = loaded_rows(book).select("end_of_period")
    as_of = _as_date(as_of)
    if as_of is not None:
        rows = rows.where(F.col("end_of_period") <= F.lit(as_of))
    return rows.agg(F.max("end_of_period")).first()[0]


def period_equals(period: dt.date | None) -> Column:
    """end_of_period = period; matches nothing when period is None."""
    if period is None:
        return F.lit(False)
    return F.col("end_of_period") == F.lit(period)


def period_at_most(period: dt.date | None) -> Column:
    if period is None:
        return F.lit(False)
    return F.col("end_of_period") <= F.lit(period)


def latest_rows(book: LoanBook, as_of=None) -> tuple[DataFrame, dt.date | None]:
    """Current rows at E, and E itself."""
    period = latest_period(book, as_of)
    return current_rows(book, period_equals(period)), period


def _periods(rows: DataFrame) -> list[dt.date]:
    """The different periods of some rows; a calendar has few."""
    return [r[0] for r in rows.select("end_of_period").distinct().collect()]


def rows_of_first_periods(book: LoanBook, period: dt.date | None, keys: Column,
                          wanted: Column | None = None) -> DataFrame:
    """Current rows up to ``period``, of only as many periods as it takes to hold the
    earliest current row of every key in use at ``period``.

    ``keys`` is an array of a row's keys; ``wanted`` narrows the rows at ``period`` whose
    keys count. The earliest loaded period of each key comes from a plain minimum, so only
    those few periods are resolved. A key whose earliest rows were all replaced by a later
    load adds its other periods.
    """
    in_use = period_equals(period) if wanted is None else period_equals(period) & wanted
    seen = loaded_rows(book).where(period_at_most(period)).select(
        "end_of_period", F.coalesce(in_use, F.lit(False)).alias("in_use"), F.explode(keys).alias("key")).where("key is not null")
    path = output_dir(book.spark, "first_periods")
    seen.groupBy("key").agg(F.min("end_of_period").alias("end_of_period"), F.max("in_use").alias("in_use")) \
        .where("in_use").select("key", "end_of_period").write.parquet(path)
    first = book.spark.read.schema("key string, end_of_period date").parquet(path)
    periods = _periods(first)
    rows = current_rows(book, F.col("end_of_period").isin(periods))
    if book.resolved:
        return rows
    kept = rows.select(F.explode(keys).alias("key"), "end_of_period").distinct()
    replaced = first.join(kept, ["key", "end_of_period"], "left_anti").select("key")
    if replaced.isEmpty():
        return rows
    others = _periods(seen.join(replaced, "key", "left_semi"))
    return current_rows(book, F.col("end_of_period").isin(sorted({*periods, *others})))


def previous_period(book: LoanBook, period: dt.date | None) -> dt.date | None:
    """The greatest end_of_period of current rows below ``period``."""
    if period is None:
        return None
    rows = loaded_rows(book).select("end_of_period").where(F.col("end_of_period") < F.lit(period))
    return rows.agg(F.max("end_of_period")).first()[0]


def latest_approval_year(book: LoanBook, period: dt.date | None) -> int | None:
    """A: the greatest calendar year of board_approval_date over current rows of
    every period up to ``period``.

    The greatest year over all rows of finished batches bounds A from above, and it
    is A as soon as one key approved in that year keeps such a row after the
    resolution. So only the keys with a row approved in that year are resolved
    (all their versions, so the resolution stays exact); the whole history is
    resolved only when none of them keeps the year.
    """
    if period is None:
        return None
    history = book.snapshot.where(period_at_most(period))
    finished = loaded_rows(book).where(period_at_most(period))
    upper = finished.agg(F.max(F.year("board_approval_date"))).first()[0]
    if upper is None:
        return None
    in_year = F.col("board_approval_date").between(F.lit(dt.date(upper, 1, 1)), F.lit(dt.date(upper, 12, 31)))
    keys = finished.where(in_year).select(*S.SNAPSHOT_KEY).distinct()
    if book.resolved:
        return upper
    winners = resolve(history.join(keys, S.SNAPSHOT_KEY, "left_semi"), book.batches)
    if winners.where(in_year).limit(1).count() > 0:
        return upper
    return resolve(history, book.batches).agg(F.max(F.year("board_approval_date"))).first()[0]


# Expected-result SQL (DuckDB) for current rows, over views loan_snapshot and
# snapshot_batch; query tests build on it. ``latest`` holds the rows at E.
CURRENT_ROWS_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (version_rank, finished_at) FROM (
        SELECT s.*, b.finished_at,
               row_number() OVER (PARTITION BY s.end_of_period, s.loan_number
                                  ORDER BY b.finished_at DESC, s.batch_id DESC) AS version_rank
        FROM loan_snapshot s JOIN snapshot_batch b ON s.batch_id = b.batch_id
        WHERE b.finished_at IS NOT NULL
    ) WHERE version_rank = 1
),
latest AS (
    SELECT * FROM cur WHERE end_of_period = (SELECT max(end_of_period) FROM cur)
)
"""


def sql_exact_ratio(num: str, den: str, scale: int, num_scale: int = 2, den_scale: int = 2) -> str:
    """DuckDB text of ``exact_ratio``: integer half-up rounding of num / den."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** den_scale})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** scale} + abs({d})) // (2 * abs({d}))))"
    step = "1" if scale == 0 else f"0.{'0' * (scale - 1)}1"
    return (f"CASE WHEN {d} <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * "
            f"CAST({step} AS DECIMAL({scale + 1},{scale})) AS DECIMAL(38,{scale})) END")
