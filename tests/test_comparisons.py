"""Baskets, year comparisons and cube checks on rows whose results were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from panier.functions.rules import CELL_MEASURES
from panier.operators import baskets, comparisons, cube_analysis

T = date(2025, 12, 15)
FACTS = "household_id string, channel string, store_gln string, store string, region string, day date, revenue decimal(18,4)"


def test_product_sets_take_the_latest_version_and_normal_lines(spark):
    schema = "saleTransactionKey string, ingestedAt timestamp, creationDate date, saleTransactionLineList array<struct<barcode string, saleTransactionLineTypeCode string>>"
    rows = [
        ("a", datetime(2025, 1, 1), T, [("9", "N")]),
        ("a", datetime(2025, 1, 2), T, [("2", "N"), ("1", "N"), ("2", "N"), ("3", "R"), (None, "N"), ("4", None), None]),
        ("b", datetime(2025, 1, 1), T, []),
        ("c", datetime(2025, 1, 1), T, None),
        ("c", datetime(2025, 1, 1), T, None),
    ]
    got = baskets.receipt_product_sets(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.ticket_id, r.products) for r in got) == [("a", ["1", "2"]), ("b", None), ("c", None)]


def test_affinity_keeps_frequent_pairs_only(spark):
    rows = [("1", ["a", "b"]), ("2", ["a", "b", "c"]), ("3", ["a"]), ("4", ["b"]), ("5", None)]
    got = baskets.product_affinity(spark.createDataFrame(rows, "ticket_id string, products array<string>"), per=2).collect()
    assert [tuple(r) for r in got] == [("a", "b", 3, 3, 2, 2 / 3, 2 / 3, 8 / 9)]


def test_households_move_between_channels(spark):
    before, after = date(2024, 12, 15), date(2024, 12, 16)
    rows = [
        ("h1", "2- MARKET", before, 5), ("h1", "1- HYPER", before, 5), ("h1", "2- MARKET", after, None),
        ("h2", "1- HYPER", after, -3), ("h3", "1- HYPER", date(2023, 12, 15), 9), (None, "1- HYPER", after, 9), ("h4", "6- AUTRES", after, 9),
    ]
    facts = spark.createDataFrame([(h, c, "g", "s", "r", d, v if v is None else Decimal(v)) for h, c, d, v in rows], FACTS)
    got = {tuple(r) for r in comparisons.channel_migration(facts, T).collect()}
    assert got == {("1- HYPER", "2- MARKET", 1, Decimal(10), Decimal(0)), ("none", "1- HYPER", 1, Decimal(0), Decimal(-3))}


def test_only_stores_open_in_all_years_are_comparable(spark):
    sales = [("a", 2025, 30), ("a", 2024, 20), ("a", 2023, 10), ("b", 2025, 7), ("b", 2023, 1)]
    facts = spark.createDataFrame([("h", "c", s, s, None, date(y, 11, 30), Decimal(v)) for s, y, v in sales], FACTS)
    got = {(r.period, r.years_back): tuple(r)[5:] for r in comparisons.comparable_store_sales(facts, T).collect()}
    for period in ("MONTH", "YTD"):
        assert got[period, 0] == (2, 1, Decimal(37), Decimal(30), Decimal("0.5"))
        assert got[period, 1] == (1, 1, Decimal(20), Decimal(20), Decimal(1))
        assert got[period, 2] == (2, 1, Decimal(11), Decimal(10), None)
    assert {p[0] for p in comparisons.comparison_periods(date(2025, 1, 9))} == {"MONTH"}


def _cube(spark, rows):
    """rows: keys, households, and one value for all other measures."""
    schema = "period string, ref_date date, channel string, region string, store string, customer string, households long, " + ", ".join(
        f"{m} {'long' if m.startswith('tickets') else 'decimal(28,4)'}" for m in CELL_MEASURES
    )
    return spark.createDataFrame([(*keys, h, *(v if m.startswith("tickets") or v is None else Decimal(v) for m in CELL_MEASURES)) for *keys, h, v in rows], schema)


def test_subtotals_that_differ_or_lack_are_named(spark):
    at = ("CAD", date(2025, 1, 1))
    rows = [
        (*at, "1", "r", "s1", "TOUS", 3, 10), (*at, "1", "r", "s2", "TOUS", 2, 5),
        (*at, "0- GROUPE", "TOUTES", "TOUS", "TOUS", 4, 15), (*at, "1", "TOUTES", "TOUS", "TOUS", 6, 15), (*at, "2", "TOUTES", "TOUS", "TOUS", 1, 1),
    ]
    got = {(r.channel, r.region): r for r in cube_analysis.cube_subtotal_check(_cube(spark, rows)).collect()}
    everything = sorted([*CELL_MEASURES, "households"])
    assert {k: (r.level, r.store_rows, r.failed) for k, r in got.items()} == {
        ("0- GROUPE", "TOUTES"): (0, 2, []),
        ("1", "TOUTES"): (1, 2, ["households"]),
        ("1", "r"): (2, 2, everything),
        ("2", "TOUTES"): (1, 0, everything),
    }
    assert got["1", "r"].revenue_all is None and got["2", "TOUTES"].stores_revenue_all is None


def test_drivers_add_up_to_the_change(spark):
    place = ("1", "r", "s", "TOUS")
    cube = _cube(spark, [("CAD", date(2025, 1, 1), *place, 3, 30), ("CAD", date(2024, 1, 1), *place, 2, 10), ("M-11", date(2024, 11, 1), *place, 2, 10)])
    got = {r.period: r for r in cube_analysis.revenue_change_drivers(cube, date(2025, 11, 30)).collect()}
    # 3 households at 5 each, then 30 visits instead of 15 at a basket of 1, which stays.
    assert tuple(got["CAD"])[-6:] == tuple(map(Decimal, (30, 10, 20, 5, 15, 0)))
    assert got["M-11"].ref_date == date(2025, 11, 1) and got["M-11"].revenue_change == -10 and got["M-11"].basket_effect is None
