"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from oracle import compare, duckdb_for
from pairs import PAIRS

# The heavier report-layer pairs run on the smallest tables only.
HEAVY = {"enrich_tickets", "monthly_cells", "customer_label", "sales_cube", "incremental_report_refresh", "revenue_change_drivers"}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf001, sf01, name):
    tables = sf001 if name in HEAVY else sf01
    job, sql = PAIRS[name]
    ok, msg = compare(job(spark, tables), duckdb_for(tables), sql)
    assert ok, msg
