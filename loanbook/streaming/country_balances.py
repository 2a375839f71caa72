"""Loans and balances per borrower country, kept current while extract lines land.

Each loan and period has a state: the record that counts now, which is the one of the file
that landed last. A record that replaces it takes the old amounts back, from the country they
stood under, and adds its own. A record that comes late, because its file was landed before
the one that counts, changes nothing, and neither does a repeated one. So the result depends on
the records alone and not on their order or on how they are split into micro-batches.

The changes of a micro-batch are summed per country and added to the balances before it, which
gives the next version of a small table for the dashboards. A micro-batch that runs again after
a stop starts from the same version and so writes the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanbook import schema as S
from loanbook.operators.cleaning import classify_lines, staging_rows
from loanbook.session import output_dir, path_exists
from loanbook.sources.tables import open_book, table_path
from loanbook.streaming.extract_stream import read_line_stream

#: Amounts of a record in cents, which sum exactly; repaid counts both parts or nothing.
CENTS = {
    "disbursed": "disbursed_amount",
    "repaid": "repaid_to_bank + repaid_third_party",
    "due": "borrowers_obligation",
}

#: What is added up per country: loans, and the sum and number of values of each amount.
MEASURES = ["loans", *[f"{part}{name}" for name in CENTS for part in ("", "n_")]]
GROUP = ["end_of_period", "country_code"]
BALANCES = "end_of_period date, country_code string, " + ", ".join(f"{m} decimal(38,0)" for m in MEASURES)

RECORD = ["landed", "file_id", "line_no", "country_code", *CENTS]
STATE = "landed long, file_id long, line_no long, country_code string, " + ", ".join(f"{c} long" for c in CENTS)
CHANGES = "end_of_period date, country_code string, " + ", ".join(f"{m} long" for m in MEASURES)


def _changes(record: tuple, sign: int) -> list:
    """The record's country, and the measures that it adds (sign 1) or takes back (-1)."""
    amounts = [x for v in record[4:] for x in ((0, 0) if v is None else (sign * v, sign))]
    return [record[3], sign, *amounts]


def replace_record(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the latest record of one loan and period and says what changes by it."""
    old = state.get if state.exists else None
    new = old
    for batch in batches:
        for row in batch[RECORD].itertuples(index=False, name=None):
            # Pandas holds a column of longs with NULLs as floats; cents are exact in both.
            record = tuple(None if pd.isna(v) else v if isinstance(v, str) else int(v) for v in row)
            if new is None or record[:3] > new[:3]:
                new = record
    if new is not old:
        state.update(new)
        rows = [_changes(new, 1)] + ([_changes(old, -1)] if old else [])
        yield pd.DataFrame([[key[0], *r] for r in rows], columns=[*GROUP, *MEASURES])


def balance_changes(staged: DataFrame, files: DataFrame) -> DataFrame:
    """The stream of changes that a stream of staging rows makes to the country balances."""
    cents = [(F.expr(amount) * 100).cast("long").alias(name) for name, amount in CENTS.items()]
    landed = files.select("file_id", F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed"))
    records = staged.join(landed, "file_id").select(
        *S.SNAPSHOT_KEY, "landed", "file_id", "line_no", "country_code", *cents)
    return records.groupBy(*S.SNAPSHOT_KEY).applyInPandasWithState(
        replace_record, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)


def _version(spark: SparkSession, out: str, below: int | None = None) -> DataFrame:
    """The newest balances, or the newest before a micro-batch."""
    path = f"{out}/balances"
    if not path_exists(spark, path):
        return spark.createDataFrame([], BALANCES)
    versions = spark.read.schema(f"{BALANCES}, batch long").parquet(path)
    if below is not None:
        versions = versions.where(F.col("batch") < below)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(newest)).drop("batch")


def start_country_balances(spark: SparkSession, lines_path: str, files: DataFrame, out: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Starts the stream over the extract lines under ``lines_path``. It keeps its progress and
    state in ``out``/checkpoint and the balances in ``out``/balances. Returns the
    StreamingQuery. For many loans, set the session's state store to RocksDB, which keeps the
    state on disk."""
    lines = read_line_stream(spark, lines_path, max_files_per_trigger)

    def add(changes: DataFrame, batch: int) -> None:
        summed = changes.unionByName(_version(spark, out, batch)).groupBy(*GROUP).agg(
            *[F.sum(m).cast("decimal(38,0)").alias(m) for m in MEASURES])
        summed.coalesce(1).write.mode("overwrite").parquet(f"{out}/balances/batch={batch}")

    writer = (balance_changes(staging_rows(classify_lines(lines, files)), files).writeStream.foreachBatch(add)
              .option("checkpointLocation", f"{out}/checkpoint").outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def country_balances(spark: SparkSession, out: str) -> DataFrame:
    """end_of_period, country_code, loans, total_disbursed, total_repaid, total_due as of the
    last micro-batch; a sum without values is NULL."""
    def total(name: str, kind: str):
        return F.when(F.col(f"n_{name}") > 0, F.col(name).cast("decimal(30,0)") / 100).cast(kind).alias(f"total_{name}")

    return _version(spark, out).where("loans > 0").select(
        *GROUP, F.col("loans").cast("long").alias("loans"),
        total("disbursed", "decimal(22,2)"), total("repaid", "decimal(23,2)"), total("due", "decimal(22,2)"))


def stream_country_balances(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Streams every landed extract line into the country balances until none is left, and
    returns them. Run again with the same ``out``, it goes on where it stopped."""
    book = open_book(spark, source)
    path = out or output_dir(spark, "stream_country_balances")
    start_country_balances(spark, table_path(source, "extract_line"), book.files, path).awaitTermination()
    return country_balances(spark, path)
