"""The six-table warehouse: four snapshot-keyed tables split from the current rows
and two insert-only dimensions, plus loading a new batch and re-keying projects.

Loads and re-keyings count only once all tables are written (see ``warehouse_store``), so a
load that stopped midway leaves nothing behind that readers or later loads would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanbook import schema as S
from loanbook.operators import current as C
from loanbook.operators.cleaning import header_layouts
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.operators.dimensions import DIMENSIONS_SQL, country_attributes, project_names
from loanbook.plans.audits import foreign_key_violations
from loanbook.plans.history import read_partitioned_by_period, write_partitioned_by_period
from loanbook.plans.ingest import ingest_extracts
from loanbook.plans.warehouse_store import DIMENSION_SCHEMAS, FILES_SCHEMA, WarehouseStore
from loanbook.session import output_dir
from loanbook.sources.tables import LoanBook, open_book

#: The load that a new warehouse is created with.
INITIAL_LOAD = "initial"

#: The outcome of a file that was loaded.
LOADED = "loaded"


def _split_table(spark: SparkSession, source, name: str, out: str | None) -> DataFrame:
    rows = C.current_rows(open_book(spark, source)).select(*S.FACT_TABLES[name])
    path = out or output_dir(spark, f"build_{name}_table")
    write_partitioned_by_period(rows, path)
    return read_partitioned_by_period(spark, path, S.struct_of(S.FACT_TABLES[name]))


def build_loans_table(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Key, borrower, the two country codes, project, type and status of every
    current row, written partitioned by end_of_period."""
    return _split_table(spark, source, "loans", out)


def build_money_table(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Key, currency, rate and the balance amounts of every current row, written
    partitioned by end_of_period."""
    return _split_table(spark, source, "money", out)


def build_dates_table(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Key and the seven lifecycle dates of every current row, written partitioned by
    end_of_period."""
    return _split_table(spark, source, "dates", out)


def build_thirdparty_table(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Key and the third-party sold, repaid and due amounts of every current row,
    written partitioned by end_of_period."""
    return _split_table(spark, source, "thirdparty", out)


def insert_projects(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """The project dimension after inserting ids not yet stored; stored names never change."""
    if existing is None:
        return new
    return existing.unionByName(new.join(existing.select("project_id"), "project_id", "left_anti"))


def insert_countries(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """The country dimension after inserting codes not yet stored and flagging
    guarantors; a stored name or region never changes and a flag is never cleared."""
    if existing is None:
        return new
    flags = new.select("country_code", F.col("is_guarantor").alias("_flag"))
    kept = (existing.join(flags, "country_code", "left")
            .withColumn("is_guarantor", F.col("is_guarantor") | F.coalesce("_flag", F.lit(False)))
            .drop("_flag"))
    added = new.join(existing.select("country_code"), "country_code", "left_anti")
    return kept.unionByName(added)


def _write_dimension(spark: SparkSession, df: DataFrame, path: str, name: str) -> DataFrame:
    df.hint("rebalance").write.mode("overwrite").parquet(path)
    return spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(path)


def build_projects_dim(spark: SparkSession, source, existing: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """project_id, project_name: the name from each project's earliest period, kept
    forever; with ``existing``, only ids not yet stored are inserted."""
    rows = C.current_rows(open_book(spark, source))
    dim = insert_projects(existing, project_names(rows))
    return _write_dimension(spark, dim, out or output_dir(spark, "build_projects_dim"), "projects")


def build_countries_dim(spark: SparkSession, source, existing: DataFrame | None = None,
                        out: str | None = None) -> DataFrame:
    """country_code, country, region, is_guarantor for every code seen as borrower or
    guarantor; with ``existing``, only new codes are inserted and flags only set."""
    rows = C.current_rows(open_book(spark, source))
    dim = insert_countries(existing, country_attributes(rows))
    return _write_dimension(spark, dim, out or output_dir(spark, "build_countries_dim"), "countries")


def cascade_key_update(rows: DataFrame, mapping: DataFrame, column: str = "project_id") -> DataFrame:
    """Applies an old -> new key mapping (columns ``old_id``, ``new_id``) to ``column``:
    end_of_period, loan_number, the mapped column and ``changed``."""
    m = mapping.select(F.col("old_id").alias(column), F.col("new_id").alias("_new"))
    joined = rows.select(*S.SNAPSHOT_KEY, column).join(m, column, "left")
    return joined.select(*S.SNAPSHOT_KEY, F.coalesce("_new", column).alias(column),
                         F.col("_new").isNotNull().alias("changed"))


def canonical_project_ids(rows: DataFrame) -> DataFrame:
    """old_id -> new_id for project ids that differ from their trimmed upper-case form."""
    ids = rows.select(F.col("project_id").alias("old_id")).where(F.col("old_id").isNotNull()).distinct()
    return (ids.withColumn("new_id", F.upper(F.trim("old_id")))
            .where(F.col("new_id") != F.col("old_id")))


def cascade_project_key(spark: SparkSession, source, mapping: DataFrame | None = None) -> DataFrame:
    """Re-keys projects: every current row's project_id after the mapping (old ids
    distinct; unmapped and NULL ids unchanged) and whether it changed. By default
    the mapping moves each project id to its trimmed upper-case form."""
    rows = C.current_rows(open_book(spark, source))
    if mapping is None:
        mapping = canonical_project_ids(rows)
    return cascade_key_update(rows, mapping)


class LoadRejected(ValueError):
    """A batch or a re-keying broke a warehouse rule; nothing was changed."""


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of a warehouse."""
    store = WarehouseStore(spark, root)
    return {name: store.table(name) for name in (*S.FACT_TABLES, *DIMENSION_SCHEMAS)}


def open_warehouse(spark: SparkSession, root: str) -> LoanBook:
    """The loans that a warehouse holds, as a loan book that every report accepts.

    Names and regions are those of the stored dimensions. A report's filter on the period
    reaches all four snapshot tables, which are partitioned by it."""
    tables = read_warehouse(spark, root)
    rows = tables["loans"]
    for name in ("money", "dates", "thirdparty"):
        rows = rows.join(tables[name], S.SNAPSHOT_KEY)
    borrowers = tables["countries"].select("country_code", "country", "region")
    guarantors = tables["countries"].select(
        F.col("country_code").alias("guarantor_country_code"), F.col("country").alias("guarantor"))
    rows = (rows.join(tables["projects"], "project_id", "left").join(borrowers, "country_code", "left")
            .join(guarantors, "guarantor_country_code", "left"))
    rows = rows.select(*S.SNAPSHOT_COLUMNS, F.lit(None).cast("long").alias("batch_id"))
    return LoanBook(spark, snapshot=rows, resolved=True, countries=tables["countries"], projects=tables["projects"])


def stored_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Loans of a warehouse that refer to rows its other tables lack: end_of_period,
    loan_number, violation."""
    tables = read_warehouse(spark, root)
    names = ("loans", "money", "dates", "thirdparty", "projects", "countries")
    return foreign_key_violations(*(tables[n] for n in names)).orderBy(*S.SNAPSHOT_KEY, "violation")


def check_foreign_keys(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Stores the current rows as a warehouse and reports the loans that refer to rows
    its other tables lack."""
    path = out or output_dir(spark, "check_foreign_keys")
    start_warehouse(spark, f"{path}/warehouse", C.current_rows(open_book(spark, source)), f"{path}/current")
    return stored_key_violations(spark, f"{path}/warehouse")


def create_warehouse(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Starts a warehouse with resolved snapshot rows (one per key)."""
    load = WarehouseStore(spark, root).begin(INITIAL_LOAD)
    for name in S.FACT_TABLES:
        load.write(name, rows)
    load.write("projects", project_names(rows))
    load.write("countries", country_attributes(rows))
    load.commit()


def start_warehouse(spark: SparkSession, root: str, rows: DataFrame, staging: str) -> None:
    """Creates a warehouse unless it is there already. The rows are written to a new folder
    under ``staging`` first, so whatever they take to compute runs once."""
    if WarehouseStore(spark, root).entries:
        return
    path = f"{staging}/{uuid.uuid4().hex}"
    write_partitioned_by_period(rows.select(*S.SNAPSHOT_COLUMNS), path)
    create_warehouse(spark, root, read_partitioned_by_period(spark, path, S.SNAPSHOT_SCHEMA))


def complete_rows(rows: DataFrame) -> DataFrame:
    """The rows that have every column the warehouse requires."""
    return rows.dropna(subset=S.REQUIRED_COLUMNS)


#: Why a file or batch is refused, by the fault that its rows show.
REFUSALS = {
    "missing": "NULL in a required column",
    "too_long": "text over its width",
    "repeated": "key repeated in the file",
    "stored": "key already loaded",
}


def key_faults(store: WarehouseStore, staged: DataFrame) -> DataFrame:
    """file_id, key, n (rows) and the faults of each key of each file of staged rows.

    Only the periods that the files bring are read from the stored loans."""
    missing = F.lit(False)
    for c in S.REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    too_long = F.greatest(*[F.length(c) - F.lit(S.text_width(c)) for c in S.TEXT_COLUMNS]) > 0
    per_key = staged.groupBy("file_id", *S.SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max(missing).alias("missing"),
        F.max(F.coalesce(too_long, F.lit(False))).alias("too_long"))
    periods = [r[0] for r in staged.select("end_of_period").distinct().collect()]
    stored = store.table("loans").where(F.col("end_of_period").isin(periods)).select(
        *S.SNAPSHOT_KEY, F.lit(True).alias("stored"))
    return per_key.join(stored, S.SNAPSHOT_KEY, "left").withColumns(
        {"stored": F.coalesce("stored", F.lit(False)), "repeated": F.col("n") > 1})


def _faults_by_file(faults: DataFrame) -> dict[int, Row]:
    return {r.file_id: r for r in faults.groupBy("file_id").agg(
        F.sum("n").alias("rows"), *[F.max(c).alias(c) for c in REFUSALS]).collect()}


def decide_files(store: WarehouseStore, staged: DataFrame, files: DataFrame) -> list[tuple[int, str, int]]:
    """(file_id, outcome, rows) of every file in landing order, as if they loaded one by one.

    One pass finds the faults of each file on its own, another which sound files share
    keys. What comes back is a row for each file and each set of files that share a key, not
    the keys, and those sets alone decide which of the files was first.
    """
    layouts = header_layouts(files).select(
        "file_id", (F.col("header_ok") & (F.col("header_columns") == len(S.SNAPSHOT_COLUMNS))).alias("header_ok"))
    landed = files.join(layouts, "file_id").orderBy("landed_at", "file_id").select("file_id", "header_ok").collect()
    before = {r.file_id: r.rows for r in store.loaded_files().join(files.select("file_id"), "file_id", "left_semi").collect()}
    faults = key_faults(store, staged.where(~F.col("file_id").isin([*before])))
    by_file = _faults_by_file(faults)
    reasons = {}
    for file_id, header_ok in landed:
        found = by_file.get(file_id)
        if not header_ok:
            reasons[file_id] = "header is not the 33 snapshot columns, each once"
        elif found is None:
            reasons[file_id] = "no valid record"
        else:
            reasons[file_id] = next((text for c, text in REFUSALS.items() if found[c]), None)
    sound = [i for i, reason in reasons.items() if reason is None]
    shared = faults.where(F.col("file_id").isin(sound)).groupBy(*S.SNAPSHOT_KEY).agg(
        F.sort_array(F.collect_set("file_id")).alias("files")).where(F.size("files") > 1).select("files").distinct()
    rivals: dict[int, set[int]] = {}
    for (group,) in shared.collect():
        for file_id in group:
            rivals.setdefault(file_id, set()).update(group)
    outcomes, accepted = [], set()
    for file_id, _ in landed:
        if file_id in before:
            outcomes.append((file_id, "loaded before", before[file_id]))
        elif reasons[file_id]:
            outcomes.append((file_id, f"refused: {reasons[file_id]}", 0))
        elif accepted & rivals.get(file_id, set()):
            outcomes.append((file_id, "refused: key loaded from an earlier file", 0))
        else:
            accepted.add(file_id)
            outcomes.append((file_id, LOADED, by_file[file_id].rows))
    return outcomes


def _store_rows(store: WarehouseStore, load_id: str, rows: DataFrame, files: list[tuple[int, int]],
                first_by: tuple[str, ...]) -> None:
    """Writes the rows of one load to all tables, loans last, and commits them together."""
    load = store.begin(load_id)
    for name in ("money", "dates", "thirdparty"):
        load.write(name, rows)
    load.write("projects", insert_projects(store.table("projects"), project_names(rows, first_by)))
    load.write("countries", insert_countries(store.table("countries"), country_attributes(rows, first_by)))
    if files:
        load.write("files", store.spark.createDataFrame(files, FILES_SCHEMA))
    load.write("loans", rows)
    load.commit()


def load_snapshot(spark: SparkSession, root: str, batch: DataFrame, load_id: str) -> dict[str, int]:
    """Loads one batch of staged snapshot rows (the 33 columns) into the warehouse.

    The whole batch is validated first: no key twice in the batch or already in ``loans``, no
    NULL in a required column, every text within its width, at least one row. A violation
    raises ``LoadRejected`` and writes nothing. New projects and countries are inserted and
    guarantors flagged. ``load_id`` names the load: run a batch that stopped under the same id
    again; a batch that was loaded under it is not loaded twice. Returns the number of rows
    loaded.
    """
    store = WarehouseStore(spark, root)
    if load_id in store.loads:
        return {"rows": 0}
    found = _faults_by_file(key_faults(store, batch.withColumn("file_id", F.lit(0).cast("long")))).get(0)
    problems = [text for c, text in REFUSALS.items() if found[c]] if found else ["no row"]
    if problems:
        raise LoadRejected("batch rejected: " + ", ".join(problems))
    _store_rows(store, load_id, batch, [], ("end_of_period",))
    return {"rows": found.rows}


def load_files(spark: SparkSession, root: str, staged: DataFrame, files: DataFrame) -> DataFrame:
    """Loads landed files into the warehouse, each whole or not at all: file_id, outcome (also
    why a file was refused), rows, in landing order.

    The result is that of loading the files one by one, but all accepted files are written and
    committed together. ``staged`` are the valid records of ``files``. A code or project is
    named by the first file that brings it. A file that was loaded before is left alone, so a
    rerun, after a stop too, stores no row twice."""
    store = WarehouseStore(spark, root)
    outcomes = decide_files(store, staged, files)
    accepted = [(file_id, rows) for file_id, outcome, rows in outcomes if outcome == LOADED]
    if accepted:
        order = spark.createDataFrame([(i, n) for n, (i, _) in enumerate(accepted)], "file_id long, load_order int")
        rows = staged.join(order, "file_id")
        _store_rows(store, f"files-{uuid.uuid4().hex}", rows, accepted, ("load_order", "end_of_period"))
    return spark.createDataFrame(outcomes, "file_id long, outcome string, rows long")


def load_warehouse(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Builds a warehouse from the current history, then loads the landed extract files, each
    whole or not at all: file_id, outcome, rows. Run again with the same ``out``, it loads
    only what is new."""
    book = open_book(spark, source)
    path = out or output_dir(spark, "load_warehouse")
    start_warehouse(spark, f"{path}/warehouse", complete_rows(C.current_rows(book)), f"{path}/current")
    return load_files(spark, f"{path}/warehouse", ingest_extracts(spark, book, f"{path}/staging"), book.files)


def dashboard_loans(spark: SparkSession, root: str) -> DataFrame:
    """The loans of the latest period of a warehouse with their names, terms and balances."""
    book = open_warehouse(spark, root)
    latest = WarehouseStore(spark, root).table("loans").agg(F.max("end_of_period")).first()[0]
    repaid = (F.col("repaid_to_bank") + F.col("repaid_third_party")).alias("total_repaid")
    return book.snapshot.where(C.period_equals(latest)).select(
        "end_of_period", "loan_number", "borrower", "country_code", "country", "region", "guarantor_country_code",
        "guarantor", "project_id", "project_name", "loan_type", "loan_status", "interest_rate",
        "original_principal_amount", "cancelled_amount", "undisbursed_amount", "disbursed_amount", repaid,
        "borrowers_obligation", "board_approval_date", "agreement_signing_date", "effective_date_most_recent",
        "first_repayment_date", "last_repayment_date", "last_disbursement_date")


def refresh_dashboard_loans(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Loads a new delivery into the warehouse of the history and lists the latest period's
    loans from the stored tables.

    Invalid records go to quarantine with a reason (``staging``), and ``outcomes`` tells for
    each file whether it was loaded or why not. Run again with the same ``out``, it stores no
    row twice."""
    book = open_book(spark, source)
    path = out or output_dir(spark, "refresh_dashboard_loans")
    root, delivery = f"{path}/warehouse", book.delivery()
    start_warehouse(spark, root, complete_rows(C.current_rows(book)), f"{path}/current")
    outcomes = load_files(spark, root, ingest_extracts(spark, delivery, f"{path}/staging"), delivery.files)
    outcomes.write.mode("overwrite").parquet(f"{path}/outcomes")
    return dashboard_loans(spark, root)


def _recoded(column: str, mapping: dict[str, str]) -> Column:
    """The column after the mapping; each value is mapped once, other values stay."""
    if not mapping:
        return F.col(column)
    pairs = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(pairs[F.col(column)], F.col(column))


def rekey_countries(spark: SparkSession, root: str, mapping: dict[str, str]) -> None:
    """Gives countries of a warehouse new codes, in the dimension and in both roles of the
    loans, in one commit. Names, regions and guarantor flags stay.

    ``mapping`` leads from old to new codes, each applied once, so two countries can swap
    codes. Raises ``LoadRejected`` and changes nothing if two countries would end up with one
    code or a code is too long. Only loads that use a changed code are written anew."""
    store = WarehouseStore(spark, root)
    countries = store.table("countries").withColumn("country_code", _recoded("country_code", mapping))
    width = S.text_width("country_code")
    too_long = sorted(new for new in mapping.values() if len(new) > width)
    if too_long:
        raise LoadRejected(f"country codes longer than {width} characters: {', '.join(too_long)}")
    taken = [r[0] for r in countries.groupBy("country_code").count().where("count > 1").select("country_code").collect()]
    if taken:
        raise LoadRejected(f"two countries would have one code: {', '.join(sorted(taken))}")
    loans = store.facts("loans")
    touched = F.col("country_code").isin([*mapping]) | F.col("guarantor_country_code").isin([*mapping])
    folders = {r[0] for r in loans.where(touched).select("write").distinct().collect()}
    load = store.begin("rekeyed-countries")
    load.write("countries", countries)
    for entry in [e for e in store.entries if e.table == "loans" and e.folder in folders]:
        rows = loans.where(F.col("write") == entry.folder)
        load.drop(entry)
        load.write("loans", rows.withColumns({c: _recoded(c, mapping) for c in S.CODE_COLUMNS}), entry.load_id)
    load.commit()


def cascade_country_key(spark: SparkSession, source, mapping: dict[str, str] | None = None,
                        out: str | None = None) -> DataFrame:
    """Stores the current loans and their countries, re-keys the countries there (see
    ``rekey_countries``) and returns end_of_period, loan_number, both codes after it and
    ``changed``. By default Namibia's code NA, which many tools read as a missing value,
    becomes XN."""
    mapping = {"NA": "XN"} if mapping is None else mapping
    path = out or output_dir(spark, "cascade_country_key")
    rows = C.current_rows(open_book(spark, source))
    store = WarehouseStore(spark, path)
    if not store.entries:
        load = store.begin(INITIAL_LOAD)
        load.write("loans", rows)
        load.write("countries", country_attributes(rows))
        load.commit()
        store = WarehouseStore(spark, path)
    known = {r[0] for r in store.table("countries").where(F.col("country_code").isin([*mapping])).select("country_code").collect()}
    rekey_countries(spark, path, mapping)
    # No two countries share a code, so a loan has a new code exactly if it was changed.
    new = [mapping[code] for code in known if mapping[code] != code]
    changed = F.coalesce(F.col("country_code").isin(new), F.lit(False)) | F.coalesce(
        F.col("guarantor_country_code").isin(new), F.lit(False))
    return WarehouseStore(spark, path).table("loans").select(*S.SNAPSHOT_KEY, *S.CODE_COLUMNS, changed.alias("changed"))


# Expected-result SQL (DuckDB) of the warehouse tables, over loan_snapshot and snapshot_batch.
BUILD_LOANS_TABLE_SQL = CURRENT_ROWS_SQL + f"SELECT {', '.join(S.LOANS_COLUMNS)} FROM cur"
BUILD_MONEY_TABLE_SQL = CURRENT_ROWS_SQL + f"SELECT {', '.join(S.MONEY_COLUMNS)} FROM cur"
BUILD_DATES_TABLE_SQL = CURRENT_ROWS_SQL + f"SELECT {', '.join(S.DATES_COLUMNS)} FROM cur"
BUILD_THIRDPARTY_TABLE_SQL = CURRENT_ROWS_SQL + f"SELECT {', '.join(S.THIRDPARTY_COLUMNS)} FROM cur"
BUILD_PROJECTS_DIM_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + "SELECT project_id, project_name FROM projects"
BUILD_COUNTRIES_DIM_SQL = CURRENT_ROWS_SQL + DIMENSIONS_SQL + (
    "SELECT country_code, country, region, is_guarantor FROM countries")
