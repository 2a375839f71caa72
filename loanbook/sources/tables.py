"""Parquet tables of the loan book: the appended snapshot history, its load
batches, and the landed raw files and their lines: the extracts and a later delivery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanbook import schema as S

TABLE_SCHEMAS = {
    "loan_snapshot": S.HISTORY_SCHEMA,
    "snapshot_batch": S.BATCH_SCHEMA,
    "extract_file": S.EXTRACT_FILE_SCHEMA,
    "extract_line": S.EXTRACT_LINE_SCHEMA,
    "delivery_file": S.EXTRACT_FILE_SCHEMA,
    "delivery_line": S.EXTRACT_LINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """A table is either ``<root>/<name>.parquet`` (file or folder) or ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table with its declared schema, columns in declared order."""
    declared = TABLE_SCHEMAS[name]
    df = spark.read.schema(declared).parquet(table_path(root, name))
    return df.select(*declared.fieldNames())


class LoanBook:
    """The input tables, read on first use from a folder or given as DataFrames.

    ``snapshot`` is the appended history (33 columns and ``batch_id``), ``batches``
    the load batches, ``files`` and ``lines`` the landed raw extracts. With
    ``resolved=True`` the snapshot is already one current row per key (for example
    the table written by ``current_snapshot_rows``), so jobs skip the resolution
    and the batch table is not needed. ``countries`` and ``projects`` are stored
    dimensions, kept up by the loads; with them, reports look names up there and don't
    scan the history for them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, *,
                 snapshot: DataFrame | None = None, batches: DataFrame | None = None,
                 files: DataFrame | None = None, lines: DataFrame | None = None,
                 resolved: bool = False,
                 countries: DataFrame | None = None, projects: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.resolved = resolved
        self.countries = countries
        self.projects = projects
        self._tables = {
            "loan_snapshot": snapshot,
            "snapshot_batch": batches,
            "extract_file": files,
            "extract_line": lines,
            "delivery_file": None,
            "delivery_line": None,
        }

    def table(self, name: str) -> DataFrame:
        df = self._tables[name]
        if df is None:
            if self.root is None:
                raise ValueError(f"table {name} was not given and there is no folder to read it from")
            df = scan_table(self.spark, self.root, name)
            self._tables[name] = df
        return df

    @property
    def snapshot(self) -> DataFrame:
        return self.table("loan_snapshot")

    @property
    def batches(self) -> DataFrame:
        return self.table("snapshot_batch")

    @property
    def files(self) -> DataFrame:
        return self.table("extract_file")

    @property
    def lines(self) -> DataFrame:
        return self.table("extract_line")

    def delivery(self) -> LoanBook:
        """The later delivery, with its files and lines in the place of the extracts."""
        return LoanBook(self.spark, self.root, files=self.table("delivery_file"), lines=self.table("delivery_line"))


def open_book(spark: SparkSession, source: "str | LoanBook") -> LoanBook:
    """Opens the loan book under a folder, or passes an already opened one through."""
    if isinstance(source, LoanBook):
        return source
    return LoanBook(spark, source)
