"""Ingesting landed extract lines as a stream.

Lines are read with Structured Streaming as they land; each record is joined to
its file's header layout (a static table) and cleaned by the same rules as the
batch ingest, so the result is the same whatever the arrival order. Cleaning is
per record and keeps no state. The file sink records each committed micro-batch
in its metadata log and the checkpoint records the source offsets, so a query
stopped at any point and restarted from the same checkpoint neither loses nor
repeats a record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.cleaning import classify_lines, rejected_lines, staging_rows
from loanbook.schema import EXTRACT_LINE_SCHEMA
from loanbook.session import output_dir
from loanbook.sources.tables import open_book, table_path


def read_line_stream(spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract lines under a path as a stream."""
    reader = spark.readStream.schema(EXTRACT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(lines_path):
        # A streaming source watches a folder; a single landed file is picked out of
        # its folder by name.
        reader = reader.option("pathGlobFilter", os.path.basename(lines_path))
        lines_path = os.path.dirname(lines_path)
    return reader.parquet(lines_path)


def start_extract_stream(spark: SparkSession, lines_path: str, files: DataFrame, out: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Starts the streaming ingest of the extract lines under ``lines_path``.

    Writes every record with its outcome to ``out``/records (``outcome=staged`` or
    ``outcome=rejected``, the latter being the quarantine) and keeps progress in
    ``out``/checkpoint. Returns the StreamingQuery.
    """
    lines = read_line_stream(spark, lines_path, max_files_per_trigger)
    classified = classify_lines(lines, files).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("staged")).otherwise(F.lit("rejected")))
    writer = (classified.writeStream.format("parquet").partitionBy("outcome")
              .option("checkpointLocation", f"{out}/checkpoint").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{out}/records")


def streamed_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records")


def stream_ingest_extracts(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Streams every landed extract line through cleaning until none is left and
    returns the staging rows written (file_id, line_no and the 33 typed columns).
    Rerunning with the same ``out`` resumes from its checkpoint."""
    book = open_book(spark, source)
    path = out or output_dir(spark, "stream_ingest_extracts")
    query = start_extract_stream(spark, table_path(source, "extract_line"), book.files, path)
    query.awaitTermination()
    return staging_rows(streamed_records(spark, path).where(F.col("outcome") == "staged"))


def stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected records a streaming ingest has written so far."""
    return rejected_lines(streamed_records(spark, out).where(F.col("outcome") == "rejected"))
