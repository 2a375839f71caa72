"""Intermediate tables in the folder that all executors share.

A table written here outlives the executors that made it, so a lost executor costs only
the tasks that read it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import checkpoint_dir


def free_prefix(columns: list[str], wanted: str) -> str:
    """The prefix, made longer until no column starts with it, so that columns an operator
    adds for a while don't clash with those of its input."""
    while any(c.lower().startswith(wanted.lower()) for c in columns):
        wanted += "_"
    return wanted


class Scratch:
    """The intermediate tables of one run of an operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/loanbook-scratch/{job}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write df as Parquet and return it read back, without its lineage."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def part(self, name: str) -> Scratch:
        """The tables of one step, in a folder of their own."""
        part = Scratch(self.spark, name)
        part.root = f"{self.root}/{name}"
        return part

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
