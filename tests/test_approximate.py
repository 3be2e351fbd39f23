"""Approximate results stay within their stated error of brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from panier.operators import analytics
from panier.operators.cube import CUBE_KEYS, household_sketch_cube, sales_cube
from panier.operators.identity import household_identity_components
from panier.plans.context import LoyaltyRun


def test_sketch_cube_matches_exact_cube(spark, sf001):
    run = LoyaltyRun(spark, sf001)
    exact = sales_cube(run.monthly_cells(), run.as_of)
    sketch = household_sketch_cube(run.monthly_cells(households="sketch"), run.as_of)
    joined = exact.join(sketch.select(*CUBE_KEYS, "households_estimate", F.col("revenue").alias("_rev")), CUBE_KEYS, "full")
    assert joined.where(F.col("households").isNull() | F.col("households_estimate").isNull()).count() == 0
    assert joined.where(~F.col("revenue").eqNullSafe(F.col("_rev"))).count() == 0
    off = joined.where(F.abs(F.col("households_estimate") - F.col("households")) > 0.05 * F.col("households"))
    assert off.count() == 0


def test_household_estimates_per_store_month(spark, sf001):
    facts = LoyaltyRun(spark, sf001).ticket_facts()
    keys = ["month", "channel", "store", "region"]
    approx = analytics.approx_households_by_store_month(facts)
    exact = (
        facts.where(F.col("household_id").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), "channel", "store", "region")
        .agg(F.count_distinct("household_id").alias("n"))
    )
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys])
    assert joined.count() == approx.count() == exact.count()
    assert joined.where(F.abs(F.col("households_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_basket_quantiles_rank_error(spark, sf001):
    facts = LoyaltyRun(spark, sf001).ticket_facts()
    result = {(r["month"], r["channel"]): r for r in analytics.basket_value_quantiles(facts).collect()}
    per_group = defaultdict(dict)
    for r in facts.where(F.col("revenue").isNotNull()).select(F.trunc("day", "month").alias("m"), "channel", "ticket_id", "revenue").collect():
        per_group[(r["m"], r["channel"])][r["ticket_id"]] = r["revenue"]
    assert set(per_group) == set(result)
    for key, tickets in per_group.items():
        values = sorted(tickets.values())
        n = len(values)
        assert result[key]["tickets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == result[key][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_identity_components_match_union_find(spark, sf001):
    run = LoyaltyRun(spark, sf001)
    holders = run.table("card_holders").collect()
    links = run.table("card_links").collect()
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in holders:
        nodes = [
            f"{p}{v}"
            for p, v in (
                ("card:", r["loyaltyCardKey"]),
                ("account:", r["loyaltyAccountKey"]),
                ("person:", r["individualKey"]),
                ("household:", r["householdKey"]),
            )
            if v is not None
        ]
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            union(nodes[0], n)
    for r in links:
        union(f"person:{r['individualKey']}", f"card:{r['loyaltyCardKey']}")
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expected = {}
    for nodes in members.values():
        least = min(nodes)
        hh = sum(1 for n in nodes if n.startswith("household:"))
        for n in nodes:
            expected[n] = (least, len(nodes), hh)
    got = {r["node"]: (r["component"], r["size"], r["households"]) for r in household_identity_components(run.table("card_holders"), run.table("card_links")).collect()}
    assert got == expected


def test_top_barcodes_are_exact_counts(spark, sf001):
    lines = LoyaltyRun(spark, sf001).core_sale_lines()
    top = analytics.top_barcodes(lines)
    counts = lines.where(F.col("barcode").isNotNull()).groupBy(F.trunc("day", "month").alias("month"), "barcode").count()
    joined = top.join(counts, ["month", "barcode"])
    assert joined.count() == top.count()
    assert joined.where(F.col("count") != F.col("lines_estimate")).count() == 0
    assert top.groupBy("month").count().where(F.col("count") > 20).count() == 0
