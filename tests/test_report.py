"""The report on a hand-computed case, both as corrected and as the original
computation gave it, plus subtotal properties of the cube."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panier.operators.cells import monthly_cells
from panier.operators.cube import compat_cube, sales_cube
from panier.plans.context import LoyaltyRun
from panier.sources.sinks import stage
from panier.operators.enrichment import ENRICHED_COLUMNS
from panier.operators.report import report

AS_OF = date(2023, 11, 15)

# Made-up tickets: one store, two households that are 'Gourmet' every month,
# and one anonymous ticket alone in its cell.
TICKETS = [
    ("T1", date(2023, 10, 5), "1", "100.50", "10"),
    ("T2", date(2023, 10, 20), "1", "50.00", "5"),
    ("T3", date(2023, 10, 21), "2", "34.00", "3"),
    ("T4", date(2023, 10, 22), None, "20.00", "2"),
    ("T5", date(2022, 10, 10), "1", "80.00", "8"),
]

SCHEMA = (
    "ticket_id string, day date, month date, household_id string, card_key string, channel string, store string, "
    "region string, store_gln string, till string, till_trx_id string, revenue decimal(18,4), units decimal(18,4), "
    "revenue_own decimal(18,4), units_own decimal(18,4), revenue_food decimal(18,4), units_food decimal(18,4), "
    "revenue_food_own decimal(18,4), units_food_own decimal(18,4), reward_now decimal(18,4), "
    "reward_deferred decimal(18,4), is_club int, is_pass int, is_app int, is_subscriber int, seg_style string, "
    "seg_lifestage string, seg_rhythm string, seg_mix int, seg_mix_online int"
)


@pytest.fixture(scope="module")
def enriched(spark):
    zero = Decimal(0)
    rows = []
    for tid, day, hh, revenue, units in TICKETS:
        rows.append(
            (
                tid, day, day.replace(day=1), hh, None if hh is None else f"C{hh}", "1- HYPER", "Store", "Region",
                "GLN1", "1", "01", Decimal(revenue), Decimal(units), zero, zero, zero, zero, zero, zero, zero, zero,
                0, 0, 0, 0, "Aucun" if hh is None else "Gourmet", "Aucun", "Aucun", 0, 0,
            )
        )
    df = spark.createDataFrame(rows, SCHEMA)
    assert df.columns == ENRICHED_COLUMNS
    return df


def _group_row(rep):
    rows = rep.where(
        (F.col("period") == "M-10") & (F.col("channel") == "0- GROUPE") & (F.col("customer") == "TOUS")
    ).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_golden_case(enriched):
    cells = monthly_cells(enriched, AS_OF)
    r = _group_row(report(sales_cube(cells, AS_OF), AS_OF))
    assert (r["revenue_cy"], r["revenue_py"], str(r["revenue_yoy"])) == (185, 80, "1.31")
    assert (r["tickets_cy"], r["tickets_py"], str(r["tickets_yoy"])) == (3, 1, "2.00")
    assert (r["households_cy"], r["households_py"], str(r["households_yoy"])) == (2, 1, "1.00")
    assert (str(r["units_per_ticket_cy"]), str(r["units_per_ticket_py"]), str(r["units_per_ticket_yoy"])) == ("6.00", "8.00", "-0.25")
    assert (str(r["basket_cy"]), str(r["basket_py"]), str(r["basket_yoy"])) == ("61.50", "80.00", "-0.23")
    assert (str(r["unit_price_cy"]), str(r["unit_price_py"]), str(r["unit_price_yoy"])) == ("10.25", "10.00", "0.03")
    assert (str(r["frequency_cy"]), str(r["frequency_py"]), str(r["frequency_yoy"])) == ("1.50", "1.00", "0.50")
    assert (str(r["spend_per_household_cy"]), str(r["spend_per_household_py"]), str(r["spend_per_household_yoy"])) == (
        "92.25",
        "80.00",
        "0.15",
    )
    assert (r["revenue_all_cy"], r["revenue_all_py"]) == (205, 80)
    assert (str(r["card_share_cy"]), str(r["card_share_py"]), str(r["card_share_yoy"])) == ("0.90", "1.00", "-0.10")
    assert len(report(sales_cube(cells, AS_OF), AS_OF).columns) == 87


def test_golden_case_as_originally_computed(enriched):
    cells = monthly_cells(enriched, AS_OF, compat=True)
    r = _group_row(report(compat_cube(cells, AS_OF), AS_OF, compat=True))
    assert r["revenue_all_cy"] == 185
    assert str(r["card_share_cy"]) == "1.00"
    assert str(r["card_share_yoy"]) == "0.00"


def test_subtotals_add_up(spark, sf001):
    from panier.plans.context import LoyaltyRun

    run = LoyaltyRun(spark, sf001)
    cube = sales_cube(run.monthly_cells(), run.as_of).where(F.col("customer") == "TOUS").cache()
    stores = cube.where((F.col("store") != "TOUS")).groupBy("period", "ref_date", "channel").agg(
        F.sum("revenue").alias("s"), F.sum("tickets_all").alias("t"), F.max("households").alias("hmax"),
        F.sum("households").alias("hsum"),
    )
    channels = cube.where((F.col("region") == "TOUTES") & (F.col("channel") != "0- GROUPE")).select(
        "period", "ref_date", "channel", "revenue", "tickets_all", "households"
    )
    joined = stores.join(channels, ["period", "ref_date", "channel"])
    assert joined.count() > 0
    assert joined.where(F.col("s") != F.col("revenue")).count() == 0
    assert joined.where(F.col("t") != F.col("tickets_all")).count() == 0
    # A parent's distinct households lie between its largest child's and the children's sum.
    assert joined.where((F.col("households") < F.col("hmax")) | (F.col("households") > F.col("hsum"))).count() == 0


def test_original_computation_shows_its_defects(spark, sf001):
    from panier.plans.report import reference_compat_report

    rep = reference_compat_report(spark, sf001).cache()
    assert rep.count() > 0
    # Own-brand food units repeat the food units.
    assert rep.where(F.col("units_food_own_cy") != F.col("units_food_cy")).count() == 0
    # Of the life stages, only the missing one is labelled.
    labels = rep.where(F.col("customer").startswith("Lifestage-")).select("customer").distinct().collect()
    assert [r[0] for r in labels] == ["Lifestage-Aucun"]
    # Every (period, geography, customer) appears once.
    keys = ["period", "channel", "region", "store", "customer"]
    assert rep.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_original_totals_count_stores_without_region_once(spark):
    from panier.functions.rules import ATTRIBUTE_COLUMNS, CELL_MEASURES
    from panier.operators.report import year_pivot

    # Made-up cells: one with a region and one without, in the reporting month.
    measures = ", ".join(f"{m} decimal(18,4)" for m in CELL_MEASURES)
    schema = f"month date, channel string, region string, store string, household_ids array<long>, {measures}"
    rows = [(date(2025, 11, 1), "1- HYPER", r, s, [h], *[Decimal(n)] * len(CELL_MEASURES)) for r, s, h, n in (("R", "S", 1, 100), (None, "T", 2, 10))]
    cells = spark.createDataFrame(rows, schema).withColumns({a: F.lit(None).cast("string") for a in ATTRIBUTE_COLUMNS})
    pivot = year_pivot(compat_cube(cells, date(2025, 12, 15)), date(2025, 12, 15), compat=True)
    total = pivot.where("channel = '1- HYPER' AND region = 'TOUTES' AND store = 'TOUS' AND customer = 'TOUS'").select("revenue_cy").distinct().collect()
    assert [float(r[0]) for r in total] == [110.0]


def test_written_cube_adds_up(spark, sf001):
    from panier.plans.report import cube_subtotal_check

    checked = cube_subtotal_check(spark, sf001)
    assert checked.count() > 0
    assert checked.where("size(failed) > 0").take(3) == []


def test_split_measures_are_not_copied_to_every_household(spark, sf001):
    run = LoyaltyRun(spark, sf001)
    cube = compat_cube(stage(run.monthly_cells(compat=True), "cells"), run.as_of)
    assert "explode(household_ids" not in cube._jdf.queryExecution().executedPlan().toString()
