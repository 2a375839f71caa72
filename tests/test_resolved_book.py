"""Reports over the written current rows (a resolved book) equal reports over the
raw appended history."""

from __future__ import annotations

import pytest

from loanbook.plans import breakdowns, exposure, history, kpis, listings, trends
from loanbook.sources.tables import LoanBook

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def resolved(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("current"))
    rows = history.current_snapshot_rows(spark, sf001, out)
    return LoanBook(spark, snapshot=rows, resolved=True)


@pytest.mark.parametrize("query", [kpis.portfolio_kpis, kpis.loans_ytd, kpis.latest_period, trends.loans_yoy_change,
                                   breakdowns.loans_by_country, exposure.exposure_by_region,
                                   listings.recent_approvals, listings.loans_dropped_from_latest,
                                   history.status_transitions])
def test_resolved_book_gives_the_same_report(spark, sf001, resolved, query):
    assert_same_rows(query(spark, resolved).collect(), query(spark, sf001).collect())
