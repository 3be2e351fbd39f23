"""Load accounting, run history and erasure. Receipts and households are made up."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from panier.operators.history import sales_by_run
from panier.operators.reconciliation import activity_spans, ticket_load_reconciliation
from panier.plans.context import LoyaltyRun
from panier.plans.erasure import forget_households
from panier.plans.loads import append_report_runs, load_tickets
from panier.sources.schemas import BARCODES, PERIPHERAL_ACTIVITIES, SALE_RECEIPTS
from panier.sources.sinks import read_properties, replace_table, write_properties

DAY = date(2025, 3, 10)


def receipt(key, arrival, lines, gln="G1", card=None, day=DAY, chain="HYP"):
    """lines: (type, department, amount) each."""
    lines = lines and [(None, d, t, None if a is None else Decimal(a), Decimal(1), None, None) for t, d, a in lines]
    named = {
        "saleTransactionKey": key, "saleTransactionOperationalKey": "ABC12", "creationDate": day, "loyaltyCardKey": card, "pointOfSaleCode": "5",
        "deliveryChainTypeKey": chain, "deliveryPlaceFunctionGlnKey": gln, "recordSource": "TRD", "businessServiceName": "CAISSE",
        "ingestedAt": arrival, "saleTransactionLineList": lines,
    }
    return tuple(named.get(f.name) for f in SALE_RECEIPTS.fields)


@pytest.fixture(scope="module")
def dims(spark):
    """Stores, barcodes, activities and card links. G2 has two store rows;
    department 20 has two intervals in March; card C2 is in two households."""
    assert [f.name for f in SALE_RECEIPTS["saleTransactionLineList"].dataType.elementType.fields][:4] == ["barcode", "departmentKey", "saleTransactionLineTypeCode", "saleAmountWithTax"]
    stores = spark.createDataFrame([(g, s, "R", "1- HYPER") for g, s in (("G1", "a"), ("G2", "b"), ("G2", "c"), (None, "d"))], "gln string, store string, region string, store_format string")
    spans = [("10", 1, 1, 12, 31, False), ("20", 1, 1, 3, 31, False), ("20", 3, 1, 12, 31, False), ("30", 1, 1, 12, 31, True), ("40", 3, 11, 12, 31, False)]
    acts = [{"chainTypeKey": "HYP", "departmentKey": d, "beginDate": date(2025, m, n), "endDate": date(2025, k, l), "peripheralActivityFlag": p} for d, m, n, k, l, p in spans]
    activities = spark.createDataFrame([tuple(a.get(f.name) for f in PERIPHERAL_ACTIVITIES.fields) for a in acts], PERIPHERAL_ACTIVITIES)
    cards = spark.createDataFrame([("C1", "A", "1"), ("C2", "A", "1"), ("C2", "B", "2")], "card_key string, account_key string, household_id string")
    return stores, spark.createDataFrame([], BARCODES), activities, cards


def test_every_line_has_one_outcome(spark, dims):
    first, second = datetime(2025, 3, 11), datetime(2025, 3, 12)
    rows = [
        *[receipt("a", second, [("N", "10", 5), ("N", "30", 7), ("R", "10", -5), (None, "10", None)], card="C1")] * 3,
        receipt("a", first, [("N", "10", 4)]),
        receipt("b", first, [("N", "20", 3), ("N", "40", 2)], gln="G2", card="C2"),
        receipt("c", first, [("N", "10", 1)], gln=None), receipt("d", first, [("N", "10", 1)], gln="?"),
        # The later version has no lines and still replaces the earlier one.
        receipt("e", first, [("N", "10", 6)]), receipt("e", second, []), receipt("f", first, None),
        receipt("g", first, [("N", "20", None)], day=date(2025, 4, 1)),
    ]
    stores, _, activities, cards = dims
    got = ticket_load_reconciliation(spark.createDataFrame(rows, SALE_RECEIPTS), stores, activities, cards).collect()
    assert {(r["day"].month, r["outcome"]): (r["lines"], r["amount"]) for r in got} == {
        (3, "replay"): (8, 14), (3, "superseded"): (2, 10), (3, "unknown_store"): (2, 2), (3, "other_type"): (2, -5),
        # Two stores, two intervals and two households count one line eight times.
        (3, "no_core_activity"): (2, 9), (3, "loaded"): (2, 8), (3, "repeated"): (7, 21), (4, "loaded"): (1, 0),
    }


def test_activity_spans_count_overlaps_once(spark, dims):
    day = lambda n: date(1970, 1, 1).fromordinal(date(1970, 1, 1).toordinal() + n)
    spans = activity_spans(dims[2]).where("department = '20'").collect()
    assert sorted((day(s["first"]), day(s["last"]), s["intervals"]) for s in spans) == [
        (date(2025, 1, 1), date(2025, 2, 28), 1), (date(2025, 3, 1), date(2025, 3, 31), 2), (date(2025, 4, 1), date(2025, 12, 31), 1),
    ]


def test_runs_see_what_had_arrived(spark, dims):
    runs = [date(2025, 3, 10), date(2025, 3, 12), date(2025, 3, 20)]
    line = lambda amount: [("N", "10", amount)]
    rows = [
        receipt("a", datetime(2025, 3, 10, 23), line(5), card="C1"),
        # Corrected twice before the second run, which sees the last version only.
        receipt("a", datetime(2025, 3, 11), line(50), card="C1"), receipt("a", datetime(2025, 3, 12, 23), line(7), card="C1"),
        *[receipt("b", datetime(2025, 3, 13), line(1), card="C1")] * 2,
        # Voided later, sold after the second run, and never seen.
        receipt("c", datetime(2025, 3, 10), line(2)), receipt("c", datetime(2025, 3, 15), []),
        receipt("d", datetime(2025, 3, 10), line(9), day=date(2025, 3, 13)), receipt("e", datetime(2025, 3, 21), line(9)), receipt("f", None, line(9)),
    ]
    got = sales_by_run(spark.createDataFrame(rows, SALE_RECEIPTS), *dims, runs).collect()
    assert sorted((r["run_date"].day, r["tickets"], r["households"], r["revenue"]) for r in got) == [(10, 2, 1, 7), (12, 2, 1, 9), (20, 3, 1, 17)]


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_history_only_grows(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    target, dates = os.path.join(scratch, "runs"), [date(2025, 10, 15), date(2025, 12, 15)]
    append_report_runs(run, target, dates[:1])
    before = _files(target)
    rows = sorted(append_report_runs(run, target, [*dates, dates[1]]).collect())
    after = _files(target)
    assert before.items() < after.items() and len(after) == len(before) + 1
    assert sorted(append_report_runs(run, target, dates[::-1]).collect()) == rows and _files(target) == after
    assert sorted(append_report_runs(run, os.path.join(scratch, "at once"), dates).collect()) == rows
    assert {r["revenue_change"] is None for r in rows if r["run_date"] == dates[0]} == {True}


def test_forgotten_households_leave_totals_and_other_files_alone(spark, sf001, scratch):
    run, facts, cells, people = LoyaltyRun(spark, sf001), *(os.path.join(scratch, t) for t in ("facts", "cells", "people"))
    before = load_tickets(run, facts, date(2025, 2, 1), date(2025, 3, 31)).toPandas()
    some = before.dropna(subset=["household_id"])
    one = some["household_id"].value_counts().index[-1]
    cards = {r[0] for r in run.card_households.where(F.col("household_id") == one).select("card_key").collect()}
    hit = (before["household_id"] == one) | before["card_key"].isin(cards)
    cell = run.monthly_cells(ranges=[(date(2025, 2, 1), date(2025, 3, 31))])
    sets = replace_table(cell, cells, None, ["month"]).select("household_ids").collect()
    replace_table(spark.createDataFrame([(int(one), 1), (-1, 2)], "household_id long, n int"), people, None)
    write_properties(spark, people, {"kept": "yes"})
    files = _files(facts)

    after = forget_households(run, [one, f"00{one}", "unknown"], facts, cells, [people]).toPandas()
    assert len(after) == len(before) and after["revenue"].sum() == before["revenue"].sum()
    assert after["household_id"].isna().sum() == (before["household_id"].isna() | hit).sum()
    assert after["card_key"].isna().sum() == (before["card_key"].isna() | hit).sum()
    days = {f"day={d}" for d in before["day"][hit]}
    kept = {f for f in files if f.split("/")[-2] not in days}
    assert kept and kept == files.keys() & _files(facts).keys()
    left = spark.read.parquet(cells).select("household_ids").collect()
    assert sorted([x for x in r[0] if x != int(one)] for r in sets) == sorted(r[0] for r in left)
    assert spark.read.parquet(people).collect() == [(-1, 2)] and read_properties(spark, people) == {"kept": "yes"}

    files = [_files(p) for p in (facts, cells, people)]
    forget_households(run, [one], facts, cells, [people])
    assert [_files(p) for p in (facts, cells, people)] == files


def test_fact_files_can_be_searched_by_household(spark, sf001, scratch):
    load_tickets(LoyaltyRun(spark, sf001), scratch, date(2025, 2, 1), date(2025, 2, 10))
    filtered = duckdb.sql(f"SELECT DISTINCT path_in_schema FROM parquet_metadata('{scratch}/day=*/*.parquet') WHERE bloom_filter_offset IS NOT NULL").fetchall()
    assert {f[0] for f in filtered} == {"household_id", "card_key"}
