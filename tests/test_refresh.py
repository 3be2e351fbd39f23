"""The daily run leaves the tables of a full computation."""

from __future__ import annotations

from datetime import datetime, timezone

from panier.operators.cells import CELL_COLUMNS
from panier.plans.context import DEFAULT_AS_OF, LoyaltyRun
from panier.plans.refresh import changed_months, new_club_members, refresh_report
from panier.sources.schemas import MONTHLY_CELLS
from panier.sources.sinks import read_table


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _files(spark, path, schema):
    return sorted(read_table(spark, path, schema).inputFiles())


def test_new_receipts_change_only_their_months_and_those_of_new_members(spark, sf001, scratch):
    since, until = datetime(2025, 11, 1, tzinfo=timezone.utc), datetime(2025, 11, 20, tzinfo=timezone.utc)
    refresh_report(spark, sf001, scratch, DEFAULT_AS_OF, since)
    cells = f"{scratch}/monthly_cells"
    old = _files(spark, cells, MONTHLY_CELLS)
    cube = refresh_report(spark, sf001, scratch, DEFAULT_AS_OF, until)
    new = _files(spark, cells, MONTHLY_CELLS)
    before = LoyaltyRun(spark, sf001, received_until=since)
    after = LoyaltyRun(spark, sf001, received_until=until)
    assert _rows(read_table(spark, cells, MONTHLY_CELLS).select(CELL_COLUMNS)) == _rows(after.monthly_cells())
    joined = {r[0] for r in after.club_members.select("household_id").exceptAll(before.club_members.select("household_id")).collect()}
    assert {r[0] for r in new_club_members(before, after).select("household_id").collect()} == joined
    # Months without a change keep their files.
    months = {f"month={m.isoformat()}" for m in changed_months(before, after)}
    kept = [f for f in old if not any(m in f for m in months)]
    assert kept and set(kept) == {f for f in new if not any(m in f for m in months)}
    rows = _rows(cube)
    assert _rows(refresh_report(spark, sf001, scratch, DEFAULT_AS_OF, until)) == rows
    assert _files(spark, cells, MONTHLY_CELLS) == new
