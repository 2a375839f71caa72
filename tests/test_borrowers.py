"""Borrowers recognised by different spellings of their names."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.operators.current import CURRENT_ROWS_SQL
from loanbook.plans.borrowers import borrower_key, exposure_by_borrower

from .conftest import duck_for

# Names made up for the test; those of a group belong to one borrower.
SAME = [
    ["Ministry of Finance", "MINISTRY OF FINANCE ", "Ministry of Finance, Perú", "Ministry of Finance of Peru",
     "Ministry of Finance, Peru acting through the Roads Office", "Ministry  of Finance of the Republic of Peru"],
    ["Ministry of Finance and Planning", "Ministry of Finance and Planning (Peru)"],
    ["Peru", "PERU"],
    ["Actingville Water Company"],
    ["Électricité", "Electricite, Peru"],
]


def test_spellings_of_a_name_share_a_key(spark):
    names = [(n, i) for i, group in enumerate(SAME) for n in group]
    countries = F.array(F.lit("republic of peru"), F.lit("peru"))
    keys = defaultdict(set)
    for r in spark.createDataFrame(names, "name string, i int").select("i", borrower_key("name", countries).alias("key")).collect():
        keys[r.i].add(r.key)
    assert all(len(k) == 1 for k in keys.values()), keys
    assert len(set.union(*keys.values())) == len(SAME)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_loan_counts_once(spark, data_dir, scale):
    rows = exposure_by_borrower(spark, f"{data_dir}/{scale}").collect()
    want = duck_for(f"{data_dir}/{scale}").execute(CURRENT_ROWS_SQL + """
        SELECT count(*), count(DISTINCT (country_code, borrower)) FILTER (borrower IS NOT NULL), sum(borrowers_obligation),
               sum(disbursed_amount) FROM latest""").fetchone()
    assert (sum(r.loans for r in rows), sum(r.spellings for r in rows), sum(r.total_due or 0 for r in rows),
            sum(r.total_disbursed or 0 for r in rows)) == want
    assert len({(r.country_code, r.borrower) for r in rows}) == len(rows) < want[1]
