"""Loading batches into the six-table warehouse: validation first, insert-only
dimensions, sticky guarantor flags, loans written last. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanbook import schema as S
from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.plans import warehouse, warehouse_store
from loanbook.plans.warehouse import (
    LoadRejected, create_warehouse, load_snapshot, read_warehouse, rekey_countries, stored_key_violations)
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def staged(spark, rows):
    """rows: (period, loan, code, gcode, project, project_name, region)."""
    out = []
    for period, loan, code, gcode, project, pname, region in rows:
        v = {c: None for c in S.SNAPSHOT_COLUMNS}
        v.update(end_of_period=period, loan_number=loan, country_code=code, country=("Country " + code) if code else None,
                 region=region, guarantor_country_code=gcode,
                 guarantor=("Country " + gcode) if gcode else None, project_id=project, project_name=pname,
                 disbursed_amount=Decimal("1.00"), board_approval_date=dt.date(2020, 1, 1))
        out.append(tuple(v[c] for c in S.SNAPSHOT_COLUMNS))
    return spark.createDataFrame(out, S.SNAPSHOT_SCHEMA)


def test_load_rules(spark, scratch_dir):
    may, jun, apr = dt.date(2024, 5, 31), dt.date(2024, 6, 30), dt.date(2024, 4, 30)
    root = f"{scratch_dir}/wh"
    create_warehouse(spark, root, staged(spark, [(may, "A1", "EC", "GB", "P1", "First name", "LAC")]))
    # The same key again is rejected and nothing changes.
    with pytest.raises(LoadRejected):
        load_snapshot(spark, root, staged(spark, [(may, "A1", "EC", None, "P1", "First name", "LAC")]), "load-0")
    # A key twice in one batch is rejected.
    with pytest.raises(LoadRejected):
        load_snapshot(spark, root, staged(spark, [(jun, "A2", "EC", None, "P1", "x", "LAC")] * 2), "load-1")
    # A NULL required column is rejected.
    with pytest.raises(LoadRejected):
        load_snapshot(spark, root, staged(spark, [(jun, "A2", None, None, "P1", "x", "LAC")]), "load-2")
    assert read_warehouse(spark, root)["loans"].count() == 1
    # A new period loads; a known project keeps its first name; GB, first seen as a
    # guarantor, keeps its NULL region when it borrows; the flag of EC is set.
    load_snapshot(spark, root, staged(spark, [(jun, "A1", "EC", "EC", "P1", "Renamed", "LAC"),
                                              (jun, "A3", "GB", None, "P9", "New project", "EUR")]), "load-3")
    # An older period loads after a newer one.
    load_snapshot(spark, root, staged(spark, [(apr, "A1", "EC", None, "P1", "Older", "LAC")]), "load-4")
    wh = read_warehouse(spark, root)
    assert wh["loans"].count() == 4 and wh["money"].count() == 4
    projects = {r.project_id: r.project_name for r in wh["projects"].collect()}
    assert projects == {"P1": "First name", "P9": "New project"}
    countries = {r.country_code: (r.region, r.is_guarantor) for r in wh["countries"].collect()}
    assert countries == {"EC": ("LAC", True), "GB": (None, True)}


def stop_after(monkeypatch, writes: int) -> None:
    """Makes the next write after so many raise."""
    done = []

    def stopping(write):
        def run(*args, **kwargs):
            if len(done) == writes:
                raise InterruptedError
            done.append(write)
            return write(*args, **kwargs)
        return run

    for name in ("write_partitioned_by_period", "write_rows", "write_manifest"):
        monkeypatch.setattr(warehouse_store, name, stopping(getattr(warehouse_store, name)))


@pytest.mark.parametrize("writes", range(7))
def test_a_stopped_load_leaves_nothing(spark, scratch_dir, monkeypatch, writes):
    """A load that stops after any of its seven writes shows nothing, and the next loads find
    no name or flag of it; its rerun shows every row once."""
    may, jun = dt.date(2024, 5, 31), dt.date(2024, 6, 30)
    root, facts = f"{scratch_dir}/wh", ["money", "dates", "thirdparty", "loans"]
    create_warehouse(spark, root, staged(spark, [(may, "A1", "EC", None, "P1", "First", "LAC")]))
    batch = staged(spark, [(jun, "A1", "EC", "EC", "P1", "First", "LAC"), (jun, "A2", "PE", None, "P2", "Wrong", "WRONG")])
    with monkeypatch.context() as patched:
        stop_after(patched, writes)
        with pytest.raises(InterruptedError):
            load_snapshot(spark, root, batch, "june")
    assert [read_warehouse(spark, root)[t].count() for t in facts] == [1] * 4
    load_snapshot(spark, root, staged(spark, [(jun, "A3", "PE", None, "P2", "Right", "LAC")]), "other")
    tables = read_warehouse(spark, root)
    assert {tuple(r) for r in tables["projects"].collect()} == {("P1", "First"), ("P2", "Right")}
    assert {(r.country_code, r.region, r.is_guarantor) for r in tables["countries"].collect()} == {
        ("EC", "LAC", False), ("PE", "LAC", False)}
    assert load_snapshot(spark, root, batch, "june") == {"rows": 2}
    assert load_snapshot(spark, root, batch, "june") == {"rows": 0}
    assert [read_warehouse(spark, root)[t].count() for t in facts] == [4] * 4


def test_an_empty_batch_is_refused(spark, scratch_dir):
    may = dt.date(2024, 5, 31)
    create_warehouse(spark, scratch_dir, staged(spark, [(may, "A1", "EC", None, "P1", "First", "LAC")]))
    with pytest.raises(LoadRejected, match="no row"):
        load_snapshot(spark, scratch_dir, staged(spark, []), "empty")


def test_countries_can_be_rekeyed(spark, scratch_dir, monkeypatch):
    """Swapped codes work in both roles; a refusal or a stop changes nothing."""
    may, jun = dt.date(2024, 5, 31), dt.date(2024, 6, 30)
    create_warehouse(spark, scratch_dir, staged(spark, [
        (may, "A1", "EC", "PE", "P1", "x", "LAC"), (may, "A2", "PE", None, "P1", "x", "LAC"), (may, "A3", "GB", None, "P1", "x", "EUR")]))
    load_snapshot(spark, scratch_dir, staged(spark, [(jun, "A3", "GB", None, "P1", "x", "EUR")]), "june")

    def stored():
        tables = read_warehouse(spark, scratch_dir)
        return ({(r.end_of_period, r.loan_number): (r.country_code, r.guarantor_country_code) for r in tables["loans"].collect()},
                {r.country_code: (r.country, r.region, r.is_guarantor) for r in tables["countries"].collect()})

    before = stored()
    for refused in ({"EC": "GB"}, {"EC": "XX", "PE": "XX"}, {"EC": "ECU"}):
        with pytest.raises(LoadRejected):
            rekey_countries(spark, scratch_dir, refused)
    for writes in range(3):
        with monkeypatch.context() as patched:
            stop_after(patched, writes)
            with pytest.raises(InterruptedError):
                rekey_countries(spark, scratch_dir, {"EC": "PE", "PE": "EC"})
    assert stored() == before
    rekey_countries(spark, scratch_dir, {"EC": "PE", "PE": "EC", "ZZ": "GB"})
    loans, countries = stored()
    assert loans == {(may, "A1"): ("PE", "EC"), (may, "A2"): ("EC", None), (may, "A3"): ("GB", None), (jun, "A3"): ("GB", None)}
    assert countries == {"PE": before[1]["EC"], "EC": before[1]["PE"], "GB": before[1]["GB"]}
    assert stored_key_violations(spark, scratch_dir).isEmpty()


def test_cascade_of_a_country_code(spark, sf001, scratch_dir):
    """Every current row is there, with Namibia's code replaced in both roles."""
    want = duck_for(sf001).execute(CURRENT_ROWS_SQL + """
        SELECT end_of_period, loan_number, CASE country_code WHEN 'NA' THEN 'XN' ELSE country_code END,
               CASE guarantor_country_code WHEN 'NA' THEN 'XN' ELSE guarantor_country_code END,
               coalesce(country_code = 'NA', false) OR coalesce(guarantor_country_code = 'NA', false) FROM cur""").fetchall()
    assert any(r[-1] for r in want)
    assert_same_rows(warehouse.cascade_country_key(spark, sf001, out=scratch_dir).collect(), want)
