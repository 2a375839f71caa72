"""How a warehouse lies in its folder, and the manifest that makes a load count.

Every write goes to a new folder of its table (``loans/write=...``) and never changes one that
is there. A manifest names the folders that belong together: those of each load for the four
snapshot tables and the list of loaded files, and the newest one for each dimension. A load
writes its tables first and the manifest, one small file, last. So readers and later loads see
all of a load or nothing of it, names and guarantor flags included, and a load that stopped
leaves only folders that no manifest names.

One load may run at a time; readers need not wait for it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schema as S
from loanbook.plans.history import read_partitioned_by_period, write_partitioned_by_period
from loanbook.session import path_exists

DIMENSION_SCHEMAS = {"projects": S.PROJECTS_SCHEMA, "countries": S.COUNTRIES_SCHEMA}

#: The landed files that were loaded, with the number of rows of each.
FILES_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("rows", T.LongType())])

MANIFEST_COLUMNS = "table string, load_id string, folder string"


@dataclass(frozen=True)
class Entry:
    """A folder of a table that counts, and the load that wrote it."""

    table: str
    load_id: str
    folder: str


def write_rows(df: DataFrame, path: str) -> None:
    """Writes in parallel; the hint lets adaptive execution merge small files."""
    df.hint("rebalance").write.parquet(path)


def write_manifest(spark: SparkSession, root: str, version: int, entries: list[Entry]) -> None:
    """One file, which the file system shows whole or not at all."""
    rows = spark.createDataFrame([(e.table, e.load_id, e.folder) for e in entries], MANIFEST_COLUMNS)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest/version={version}")


class WarehouseStore:
    """A warehouse as its newest manifest describes it when it is opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version, self.entries = -1, []
        if path_exists(spark, f"{root}/manifest"):
            manifests = spark.read.schema(f"{MANIFEST_COLUMNS}, version int").parquet(f"{root}/manifest")
            newest = manifests.agg(F.max("version")).first()[0]
            if newest is not None:
                self.version = newest
                self.entries = [Entry(r.table, r.load_id, r.folder)
                                for r in manifests.where(F.col("version") == newest).collect()]

    @property
    def loads(self) -> set[str]:
        return {e.load_id for e in self.entries}

    def folders(self, table: str) -> list[str]:
        return [e.folder for e in self.entries if e.table == table]

    def facts(self, table: str) -> DataFrame:
        """A snapshot table, with the folder of each row in ``write``."""
        schema = S.struct_of(S.FACT_TABLES[table], [("write", T.StringType())])
        rows = read_partitioned_by_period(self.spark, f"{self.root}/{table}", schema)
        return rows.where(F.col("write").isin(self.folders(table)))

    def table(self, name: str) -> DataFrame:
        """Any of the six tables."""
        if name in S.FACT_TABLES:
            return self.facts(name).drop("write")
        folder, = self.folders(name)
        return self.spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(f"{self.root}/{name}/write={folder}")

    def loaded_files(self) -> DataFrame:
        """file_id and rows of the landed files that were loaded."""
        paths = [f"{self.root}/files/write={folder}" for folder in self.folders("files")]
        if not paths:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.schema(FILES_SCHEMA).parquet(*paths)

    def begin(self, load_id: str) -> Load:
        return Load(self, load_id)


@dataclass
class Load:
    """The writes of one load, which count together once they are committed."""

    store: WarehouseStore
    load_id: str
    added: list[Entry] = field(default_factory=list)
    dropped: list[Entry] = field(default_factory=list)

    def write(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Adds rows to a snapshot table or the list of files, or replaces a dimension."""
        folder = f"w{uuid.uuid4().hex}"
        path = f"{self.store.root}/{table}/write={folder}"
        if table in S.FACT_TABLES:
            write_partitioned_by_period(df.select(*S.FACT_TABLES[table]), path)
        else:
            write_rows(df, path)
        if table in DIMENSION_SCHEMAS:
            self.dropped += [e for e in self.store.entries if e.table == table]
        self.added.append(Entry(table, load_id or self.load_id, folder))

    def drop(self, entry: Entry) -> None:
        """Leaves a folder out from now on."""
        self.dropped.append(entry)

    def commit(self) -> None:
        kept = [e for e in self.store.entries if e not in self.dropped]
        write_manifest(self.store.spark, self.store.root, self.store.version + 1, kept + self.added)
