"""Staging rows to and from a relational database through Spark's JDBC source.

The upload binds columns by name and can declare the database column types; the
read-back splits the table into ranges of a numeric column so several tasks
read it in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Database column types of the staging table, in the warehouse widths.
STAGING_COLUMN_TYPES = (
    "loan_number VARCHAR(10), region VARCHAR(50), country_code VARCHAR(2), country VARCHAR(50), "
    "borrower VARCHAR(100), guarantor_country_code VARCHAR(2), guarantor VARCHAR(50), "
    "loan_type VARCHAR(5), loan_status VARCHAR(50), currency_of_commitment VARCHAR(50), "
    "project_id VARCHAR(10), project_name VARCHAR(100)"
)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 10_000,
               column_types: str | None = STAGING_COLUMN_TYPES) -> None:
    """Uploads rows to ``table``; ``mode='overwrite'`` replaces it, ``'append'`` adds."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Reads ``table`` back in ``partitions`` ranges of the numeric ``column``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
