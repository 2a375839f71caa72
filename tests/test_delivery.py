"""A delivery loaded and audited by Spark, against plain Python that takes its files one by one."""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest

from loanbook import schema as S
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.plans import warehouse
from loanbook.plans.loan_history import COMPARED_COLUMNS, restatement_changes
from loanbook.plans.warehouse import load_files, read_warehouse, refresh_dashboard_loans
from tests.brute_cleaning import canonical, clean_record
from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.test_warehouse import staged

MAY, JUN = dt.date(2024, 5, 31), dt.date(2024, 6, 30)


def delivered_files(con):
    """(file_id, landed_at, valid records in line order or None for an unusable header), as landed."""
    files = con.execute("SELECT file_id, source, header, landed_at FROM delivery_file ORDER BY landed_at, file_id").fetchall()
    for file_id, source, header, landed_at in files:
        if sorted(map(canonical, next(csv.reader([header])))) != sorted(S.SNAPSHOT_COLUMNS):
            yield file_id, landed_at, None
            continue
        lines = con.execute("SELECT line_no, line FROM delivery_line WHERE file_id = ? ORDER BY line_no", [file_id]).fetchall()
        records = [(n, clean_record(header, source, line)[0]) for n, line in lines]
        yield file_id, landed_at, [(n, r) for n, r in records if r]


def name_first(rows, countries, projects):
    """Adds the codes and projects of one load that have no name yet."""
    seen, named = {}, {}
    for r in rows:
        for code, role, name, region in ((r["country_code"], 0, r["country"], r["region"]),
                                         (r["guarantor_country_code"], 1, r["guarantor"], None)):
            seen.setdefault(code, {}).setdefault((r["end_of_period"], role), []).append((name, region))
        named.setdefault(r["project_id"], {}).setdefault(r["end_of_period"], []).append(r["project_name"])
    least = lambda values: min((v for v in values if v is not None), default=None)
    for code, by in seen.items():
        first = by[min(by)]
        countries.setdefault(code, (least(n for n, _ in first), least(g for _, g in first)))
    for project, by in named.items():
        projects.setdefault(project, least(by[min(by)]))


def refreshed(con):
    rows = con.execute(CURRENT_ROWS_SQL + f"SELECT {', '.join(S.SNAPSHOT_COLUMNS)} FROM cur").fetchall()
    incomplete = lambda r: any(r[c] is None for c in S.REQUIRED_COLUMNS)
    start = [r for r in (dict(zip(S.SNAPSHOT_COLUMNS, v)) for v in rows) if not incomplete(r)]
    countries, projects, outcomes = {}, {}, {}
    name_first(start, countries, projects)
    key = lambda r: (r["end_of_period"], r["loan_number"])
    held = {key(r): r for r in start}
    for file_id, _, records in delivered_files(con):
        new = [r for _, r in records or []]
        keys = {key(r) for r in new}
        outcomes[file_id] = bool(new) and len(keys) == len(new) and not any(map(incomplete, new)) and not keys & held.keys()
        if outcomes[file_id]:
            held |= {key(r): r for r in new}
            name_first(new, countries, projects)
    latest = max(p for p, _ in held)
    both = lambda a, b: None if a is None or b is None else a + b
    return outcomes, [(
        *key(r), r["borrower"], r["country_code"], *countries[r["country_code"]], r["guarantor_country_code"],
        countries[r["guarantor_country_code"]][0] if r["guarantor_country_code"] else None, r["project_id"],
        projects[r["project_id"]], r["loan_type"], r["loan_status"], r["interest_rate"], r["original_principal_amount"],
        r["cancelled_amount"], r["undisbursed_amount"], r["disbursed_amount"], both(r["repaid_to_bank"], r["repaid_third_party"]),
        r["borrowers_obligation"], r["board_approval_date"], r["agreement_signing_date"], r["effective_date_most_recent"],
        r["first_repayment_date"], r["last_repayment_date"], r["last_disbursement_date"])
        for r in held.values() if r["end_of_period"] == latest]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_matches_loading_file_by_file(spark, data_dir, scratch_dir, scale):
    outcomes, want = refreshed(duck_for(f"{data_dir}/{scale}"))
    assert_same_rows(refresh_dashboard_loans(spark, f"{data_dir}/{scale}", scratch_dir).collect(), want)
    told = lambda: {r.file_id: r.outcome for r in spark.read.parquet(f"{scratch_dir}/outcomes").collect()}
    assert {i: o == "loaded" for i, o in told().items()} == outcomes
    assert_same_rows(refresh_dashboard_loans(spark, f"{data_dir}/{scale}", scratch_dir).collect(), want)
    assert {i: o == "loaded before" for i, o in told().items()} == outcomes


def test_only_the_first_of_files_that_share_a_key_loads(spark, scratch_dir):
    """File 2 shares a key with file 1 and file 3 with file 2, which was refused, so 3 loads."""
    warehouse.create_warehouse(spark, scratch_dir, staged(spark, [(MAY, "A1", "EC", None, "P1", "x", "LAC")]))
    loans = {1: ["B1", "B2"], 2: ["B2", "B3"], 3: ["B3"], 4: ["A1"], 5: [], 6: ["B9"], 7: ["C1", "C1"]}
    rows = None
    for file_id, numbers in loans.items():
        more = staged(spark, [(MAY if n == "A1" else JUN, n, "PE", None, "P2", f"file {file_id}", "LAC") for n in numbers])
        more = more.selectExpr("*", f"{file_id}L AS file_id")
        rows = more if rows is None else rows.unionByName(more)
    # File 6 landed first and its header lacks a column.
    files = [(i, f"{i}.csv", "csv", ",".join(S.SNAPSHOT_COLUMNS[i == 6:]), dt.datetime(2024, 7, 1 if i == 6 else 2)) for i in loans]
    found = load_files(spark, scratch_dir, rows, spark.createDataFrame(files, S.EXTRACT_FILE_SCHEMA)).collect()
    assert [r.file_id for r in found] == [6, 1, 2, 3, 4, 5, 7]
    assert {r.file_id: r.outcome for r in found} == {
        1: "loaded", 2: "refused: key loaded from an earlier file", 3: "loaded", 4: "refused: key already loaded",
        5: "refused: no valid record", 6: "refused: header is not the 33 snapshot columns, each once",
        7: "refused: key repeated in the file"}
    tables = read_warehouse(spark, scratch_dir)
    assert {r.loan_number for r in tables["loans"].collect()} == {"A1", "B1", "B2", "B3"}
    assert {r.project_id: r.project_name for r in tables["projects"].collect()} == {"P1": "x", "P2": "file 1"}


def text(value):
    return None if value is None else f"{value:f}" if isinstance(value, Decimal) else str(value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatements_match_plain_comparison(spark, data_dir, scale):
    con = duck_for(f"{data_dir}/{scale}")
    versions = {}
    rows = con.execute(f"""
        SELECT DISTINCT {', '.join('s.' + c for c in S.SNAPSHOT_COLUMNS)}, b.finished_at, s.batch_id FROM loan_snapshot s
        JOIN snapshot_batch b ON s.batch_id = b.batch_id WHERE b.finished_at IS NOT NULL
        ORDER BY b.finished_at, s.batch_id""").fetchall()
    for *values, _, batch_id in rows:
        r = dict(zip(S.SNAPSHOT_COLUMNS, values))
        versions.setdefault((r["end_of_period"], r["loan_number"]), []).append((r, batch_id, None))
    for file_id, _, records in delivered_files(con):
        for _, r in records or []:
            versions.setdefault((r["end_of_period"], r["loan_number"]), []).append((r, None, file_id))
    want = [(*key, n + 2, c, batch_id, file_id, text(old[c]), text(new[c]))
            for key, found in versions.items() for n, ((old, *_), (new, batch_id, file_id)) in enumerate(zip(found, found[1:]))
            for c in COMPARED_COLUMNS if old[c] != new[c]]
    assert want and any(r[-3] for r in want)
    assert_same_rows(restatement_changes(spark, f"{data_dir}/{scale}").collect(), want)


def cleaned_extracts(con):
    """(landed_at, file_id, line_no) and the values of every valid extract record."""
    for header, source, line, *order in con.execute("""
            SELECT f.header, f.source, l.line, f.landed_at, f.file_id, l.line_no
            FROM extract_line l JOIN extract_file f ON l.file_id = f.file_id""").fetchall():
        record, _ = clean_record(header, source, line)
        if record:
            yield order, record


def current_versions(con):
    rows = con.execute(CURRENT_ROWS_SQL + f"SELECT {', '.join(S.SNAPSHOT_COLUMNS)} FROM cur").fetchall()
    return {r[:2]: r for r in rows}
