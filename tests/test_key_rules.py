"""Key rules on made-up rows: primary keys, restricted deletes and key cascades."""

from __future__ import annotations

import datetime as dt

from loanbook.plans.audits import check_primary_key, restricted_deletes
from loanbook.plans.warehouse import cascade_key_update

E = dt.date(2024, 5, 31)


def test_primary_key_clashes(spark):
    batch = spark.createDataFrame([(E, "A1"), (E, "A1"), (E, "A2"), (E, "A3")], "end_of_period date, loan_number string")
    stored = spark.createDataFrame([(E, "A3")], "end_of_period date, loan_number string")
    got = {(r.loan_number, r.rows, r.stored) for r in check_primary_key(batch, stored).collect()}
    assert got == {("A1", 2, False), ("A3", 1, True)}


def test_restricted_delete_and_cascade(spark):
    rows = spark.createDataFrame([(E, "A1", "P1"), (E, "A2", "P1"), (E, "A3", "p2 "), (E, "A4", None)],
                                 "end_of_period date, loan_number string, project_id string")
    doomed = spark.createDataFrame([("P1",), ("P9",)], "project_id string")
    assert {tuple(r) for r in restricted_deletes(rows, doomed).collect()} == {("P1", 2)}
    mapping = spark.createDataFrame([("p2 ", "P2")], "old_id string, new_id string")
    got = {(r.loan_number, r.project_id, r.changed) for r in cascade_key_update(rows, mapping).collect()}
    assert got == {("A1", "P1", False), ("A2", "P1", False), ("A3", "P2", True), ("A4", None, False)}
