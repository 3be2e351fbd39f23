"""Recommendations and lapse risk on made-up households with known habits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from panier.operators.lapse import household_lapse_risk
from panier.operators.recommendations import household_product_recommendations, household_purchases

PURCHASES = "household_id string, barcode string, tickets bigint"


def test_held_out_purchases_are_found_more_often_than_by_popularity(spark):
    """Made-up households of four tastes buy 15 of 40 products of their taste;
    three purchases of each are kept back."""
    rng = random.Random(3)
    bought, kept_back = defaultdict(set), {}
    for h in range(240):
        basket = rng.sample([f"{h % 4}-{i}" for i in range(40)], 15)
        bought[f"h{h}"], kept_back[f"h{h}"] = set(basket[3:]), set(basket[:3])
    rows = [(h, p, rng.randint(1, 5)) for h, products in bought.items() for p in sorted(products)]
    offered = defaultdict(list)
    for r in household_product_recommendations(spark.createDataFrame(rows, PURCHASES), n=10).orderBy("rank").collect():
        offered[r.household_id].append(r.barcode)
    popular = [p for p, _ in Counter(p for _, p, _ in rows).most_common()]
    found = sum(len(kept_back[h] & set(offered[h])) for h in bought)
    by_popularity = sum(len(kept_back[h] & set([p for p in popular if p not in bought[h]][:10])) for h in bought)
    assert all(len(set(offered[h])) == 10 and not bought[h] & set(offered[h]) for h in bought)
    assert found > 2 * by_popularity


def test_a_household_that_bought_nearly_all_gets_the_rest(spark):
    rows = [("all", str(i), 1) for i in range(98)] + [("few", str(i), 2) for i in range(90, 100)]
    got = household_product_recommendations(spark.createDataFrame(rows, PURCHASES), n=5).collect()
    offers = defaultdict(set)
    for r in got:
        offers[r.household_id].add(r.barcode)
    assert offers["all"] == {"98", "99"} and len(offers["few"]) == 5
    assert household_product_recommendations(spark.createDataFrame([], PURCHASES)).count() == 0


def test_overdue_households_are_at_risk_and_later_days_play_no_part(spark):
    """Half of the made-up households come every 10 days, the others every 80
    and at times not for long. At the end, all have been away for 40 days."""
    rng, end, rows = random.Random(5), date(2025, 6, 30), []
    for h in range(120):
        day = end - timedelta(900 + rng.randint(0, 9))
        while day <= end - timedelta(40):
            rows.append((f"h{h}", f"{h}-{day}", day))
            day += timedelta(10 if h % 2 else rng.choice((80, 80, 200)))
        rows.append((f"h{h}", f"{h}-last", end - timedelta(40)))
    schema = "household_id string, ticket_id string, day date"
    facts = spark.createDataFrame(rows + [(None, "anonymous", end)], schema)
    later = spark.createDataFrame([("h0", "later", end + timedelta(3)), ("new", "new", end + timedelta(3))], schema)
    got = {r.household_id: r for r in household_lapse_risk(facts, end).collect()}
    assert len(got) == 120 and all(0 <= r.lapse_probability <= 1 and r.last_day == end - timedelta(40) for r in got.values())
    regular, seldom = ([got[f"h{h}"].lapse_probability for h in range(odd, 120, 2)] for odd in (1, 0))
    assert sum(regular) < sum(seldom)
    again = {r.household_id: r for r in household_lapse_risk(facts.union(later), end).collect()}
    assert {h: (r.tickets, round(r.lapse_probability, 9)) for h, r in again.items()} == {h: (r.tickets, round(r.lapse_probability, 9)) for h, r in got.items()}


def test_without_earlier_dates_the_risk_grows_with_the_time_since_the_last_visit(spark):
    end = date(2025, 6, 30)
    facts = spark.createDataFrame([("a", "1", end), ("b", "2", end - timedelta(30))], "household_id string, ticket_id string, day date")
    got = {r.household_id: r.lapse_probability for r in household_lapse_risk(facts, end).collect()}
    assert got["a"] == 0 < got["b"] < 1
    assert household_lapse_risk(facts.limit(0), end).count() == 0


def test_tickets_of_all_cards_of_a_household_add_up(spark):
    # Made-up receipts: household 1 has two cards and buys A with both.
    line = lambda barcode: (barcode, "D", "N", 5, 1, 0, 0)
    schema = (
        "saleTransactionKey string, creationDate date, ingestedAt timestamp, loyaltyCardKey string, deliveryPlaceFunctionGlnKey string, "
        "pointOfSaleCode string, deliveryChainTypeKey string, recordSource string, businessServiceName string, saleTransactionLineList "
        "array<struct<barcode: string, departmentKey: string, saleTransactionLineTypeCode: string, saleAmountWithTax: int, saleUnitQuantity: int, "
        "immediateRewardAmountWithTax: int, deferredRewardAmountWithTax: int>>"
    )
    day = date(2025, 1, 1)
    row = lambda key, card, *codes: (key, day, datetime(2025, 1, 2), card, "G", "1", "HYP", "S", "X", [line(c) for c in codes])
    receipts = spark.createDataFrame([row("T1", "C1", "A", "A", "B"), row("T2", "C2", "A"), row("T3", "C3", "A"), row("T4", None, "A")], schema)
    stores = spark.createDataFrame([("G", "S", "R", "1- HYPER")], "gln string, store string, region string, store_format string")
    barcodes = spark.createDataFrame([("A", "1", "S", ("H",))], "barcode string, brandtypekey string, sectorKey string, structHyp struct<hypSectorKey: string>")
    activities = spark.createDataFrame([("HYP", "D", day, day, False)], "chainTypeKey string, departmentKey string, beginDate date, endDate date, peripheralActivityFlag boolean")
    cards = spark.createDataFrame([("C1", "1"), ("C2", "1"), ("C2", "1"), ("C3", "2")], "card_key string, household_id string")
    bought = household_purchases(receipts, stores, barcodes, activities, cards)
    assert sorted(map(tuple, bought.collect())) == [("1", "A", 2), ("1", "B", 1), ("2", "A", 1)]
