"""Customer views on rows whose results were worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from panier.operators import comparisons, customers

FACTS = "ticket_id string, household_id string, channel string, store_gln string, day date, revenue decimal(18,4)"


def test_stores_share_households_within_the_promised_error(spark):
    """Households 0 to 300,000 shop at a, half of them and as many others at
    b, and none of them at c; anonymous tickets count nowhere."""
    visits = spark.range(600_000).selectExpr(
        "CAST(id AS STRING) AS household_id",
        "explode(filter(array(IF(id < 300000, 'a', NULL), IF(id BETWEEN 150000 AND 449999, 'b', NULL), IF(id >= 599990, 'c', NULL)), x -> x IS NOT NULL)) AS store_gln",
    )
    facts = visits.union(visits.where("store_gln = 'c'")).union(spark.sql("SELECT CAST(NULL AS STRING), 'd'"))
    got = {(r.store_a, r.store_b): r for r in customers.store_household_overlap(facts).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    both = got["a", "b"]
    assert both.households_a == pytest.approx(300_000, rel=0.02) and both.households_b == pytest.approx(300_000, rel=0.02)
    assert abs(both.shared_households - 150_000) <= 0.02 * (150_000 * 450_000) ** 0.5
    assert got["a", "c"].households_b == 10 and got["a", "c"].shared_households == got["b", "c"].shared_households == 0


def test_uplift_compares_members_with_households_of_the_same_band(spark):
    """With one month before and after: both households spend 10 before; the
    member then spends 16 and the other 12. The third joined a month earlier."""
    rows = [("m", 3, 10), ("m", 4, 16), ("c", 3, 10), ("c", 4, 12), ("e", 3, 10), ("e", 4, 99), ("new", 4, 50), ("idle", 4, None)]
    facts = spark.createDataFrame([(h + str(m), h, "1- HYPER", "g", date(2025, m, 5), v if v is None else Decimal(v)) for h, m, v in rows], FACTS)
    active = facts.select("household_id").distinct()
    clubs = spark.createDataFrame([("m", date(2025, 4, 1)), ("e", date(2025, 3, 1)), ("new", date(2025, 4, 1))], "household_id string, enrol_month date")
    got = customers.club_uplift(facts, active, clubs, date(2025, 5, 9), k=1).collect()
    # 'c' comes first of two and so falls in band 1, 'm' in band 3.
    assert [tuple(r) for r in got] == [(date(2025, 4, 1), 3, 1, 0, Decimal(10), Decimal(16), Decimal(0), Decimal(0), None)]
    more = facts.union(spark.createDataFrame([(f"z{i}{m}", f"m{i}", "1- HYPER", "g", date(2025, m, 5), Decimal(v)) for i in range(8) for m, v in ((3, 10), (4, 13))], FACTS))
    got = customers.club_uplift(more, more.select("household_id").distinct(), clubs, date(2025, 5, 9), k=1).collect()
    assert [(r.band, r.members, r.controls, r.uplift) for r in got] == [(1, 1, 1, Decimal(4))]
    assert customers.club_uplift(facts.limit(0), active, clubs, date(2025, 5, 9)).count() == 0


def test_prices_stand_still_when_only_the_mix_changes(spark):
    old, new = date(2024, 5, 3), date(2025, 5, 20)
    rows = [
        (old, "d", "dear", 10, 1), (old, "d", "cheap", 9, 9), (new, "d", "dear", 90, 9), (new, "d", "cheap", 1, 1),
        (old, "e", "a", 2, 1), (new, "e", "a", 3, 1), (new, "e", "new", 9, 1), (new, "e", None, 9, 1), (new, "e", "a", -3, 1), (new, "f", "a", 1, 1),
    ]
    lines = spark.createDataFrame([(a, b, c, Decimal(v), Decimal(q)) for a, b, c, v, q in rows], "day date, department string, barcode string, amount decimal(18,4), quantity decimal(18,4)")
    got = {r.department: r for r in comparisons.like_for_like_prices(lines).collect()}
    assert set(got) == {"d", "e"}
    assert (got["d"].products, got["d"].coverage, got["d"].price_index) == (2, 1, 1)
    assert got["d"].unit_price_index == pytest.approx(9.1 / 1.9) == got["d"].mix_index
    assert (got["e"].products, got["e"].coverage, got["e"].price_index, got["e"].unit_price_index, got["e"].mix_index) == (1, 0.25, 1.5, 3, 2)
