"""Streamed country balances against plain Python, in any order and after restarts."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from loanbook import schema as S
from loanbook.sources.tables import open_book
from loanbook.streaming.country_balances import country_balances, start_country_balances, stream_country_balances
from tests.brute_cleaning import clean_record
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def expected(folder: str) -> list[tuple]:
    con = duck_for(folder)
    latest = {}
    for header, source, line, *order in con.execute("""
            SELECT f.header, f.source, l.line, f.landed_at, f.file_id, l.line_no
            FROM extract_line l JOIN extract_file f ON l.file_id = f.file_id""").fetchall():
        r, _ = clean_record(header, source, line)
        if r:
            key = (r["end_of_period"], r["loan_number"])
            latest[key] = max(latest.get(key, (order, r)), (order, r), key=lambda x: x[0])
    groups = defaultdict(list)
    for _, r in latest.values():
        groups[r["end_of_period"], r["country_code"]].append(r)

    def total(rows, *columns):
        values = [sum(r[c] for c in columns) for r in rows if all(r[c] is not None for c in columns)]
        return sum(values, Decimal(0)) if values else None

    return [(*key, len(rows), total(rows, "disbursed_amount"), total(rows, "repaid_to_bank", "repaid_third_party"),
             total(rows, "borrowers_obligation")) for key, rows in groups.items()]


def test_streamed_balances_match(spark, sf001, scratch_dir):
    want = expected(sf001)
    assert_same_rows(stream_country_balances(spark, sf001, scratch_dir).collect(), want)
    # Nothing new has landed, so running on changes nothing.
    assert_same_rows(stream_country_balances(spark, sf001, scratch_dir).collect(), want)


def test_order_splits_and_restarts_do_not_matter(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    book = open_book(spark, folder)
    lines = book.lines.collect()
    rnd = random.Random(7)
    rnd.shuffle(lines)
    landing, out, start = f"{scratch_dir}/landing", f"{scratch_dir}/out", 0
    while start < len(lines):
        end = start + rnd.randint(len(lines) // 6, len(lines) // 3)
        # Some lines land twice.
        part = lines[start:end] + rnd.sample(lines[:end], 20)
        spark.createDataFrame(part, S.EXTRACT_LINE_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        start_country_balances(spark, landing, book.files, out, max_files_per_trigger=1).awaitTermination()
        start = end
    assert_same_rows(country_balances(spark, out).collect(), expected(folder))
