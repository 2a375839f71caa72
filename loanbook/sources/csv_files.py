"""CSV files in and out: raw extracts of both dialects, cleaned staging exports,
and staging loads.

Spark's CSV defaults differ from what these files need: quotes inside a field
are doubled (``escape='"'``), edge spaces are data (both ``ignore*WhiteSpace``
options off when writing), and a file is read as all strings and typed by name
afterwards, never by position or inference. ``multiLine`` stays off so files
split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanbook import schema as S

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "inferSchema": "false",
                "multiLine": "false", "mode": "PERMISSIVE"}
WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _paths(paths: "str | Sequence[str]") -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_raw_csv(spark: SparkSession, paths: "str | Sequence[str]") -> DataFrame:
    """All-string DataFrame with the files' own header names. Every file given in one
    call must share one header layout; read each layout separately and clean them
    into the staging schema before combining."""
    return spark.read.options(**READ_OPTIONS).csv(_paths(paths))


def read_export_csv(spark: SparkSession, paths: "str | Sequence[str]") -> DataFrame:
    """Downloaded extracts: display headers (``Borrower's Obligation``) and dates like
    ``05/31/2024 12:00:00 AM``. Clean with ``clean_snapshot(df, 'csv')``."""
    return read_raw_csv(spark, paths)


def read_api_csv(spark: SparkSession, paths: "str | Sequence[str]") -> DataFrame:
    """API pages already landed as files: snake-case headers and ISO dates.
    Clean with ``clean_snapshot(df, 'api')``."""
    return read_raw_csv(spark, paths)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header and NULL as an empty field."""
    df.write.options(**WRITE_OPTIONS).option("nullValue", "").mode(mode).csv(path)


def write_csv_null_token(df: DataFrame, path: str, token: str = "NULL", mode: str = "overwrite") -> None:
    """CSV with a header and NULL spelled as ``token``; column types stay intact."""
    df.write.options(**WRITE_OPTIONS).option("nullValue", token).mode(mode).csv(path)


def load_staging_csv(spark: SparkSession, path: str, null_token: str = "") -> DataFrame:
    """Loads a cleaned staging CSV into the typed 33 staging columns. The header is
    checked against the declared schema by name (``enforceSchema=False``)."""
    return (spark.read.options(**READ_OPTIONS).option("nullValue", null_token)
            .option("enforceSchema", "false").option("dateFormat", "yyyy-MM-dd")
            .schema(S.SNAPSHOT_SCHEMA).csv(path))


def shape_audit(raw: DataFrame, clean: Callable[[DataFrame], DataFrame]
                ) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Row and column counts before and after cleaning, observed while the data flows
    rather than by extra scans. Returns the cleaned frame (with both observers in its
    plan) and a function that, once that frame has run, gives ``rows_in``,
    ``columns_in``, ``rows_out`` and ``columns_out``."""
    seen_in, seen_out = Observation("rows_in"), Observation("rows_out")
    observed_raw = raw.observe(seen_in, F.count(F.lit(1)).alias("rows"))
    cleaned = clean(observed_raw)
    cleaned = cleaned.observe(seen_out, F.count(F.lit(1)).alias("rows"))

    def result() -> dict[str, int]:
        return {"rows_in": seen_in.get["rows"], "columns_in": len(raw.columns),
                "rows_out": seen_out.get["rows"], "columns_out": len(cleaned.columns)}

    return cleaned, result
