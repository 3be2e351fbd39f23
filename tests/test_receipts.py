"""Receipts that arrive once are not shuffled; repeated ones lose nothing."""

from __future__ import annotations

from datetime import date, datetime

from panier.operators.receipts import latest_receipts, receipt_validation

SCHEMA = (
    "saleTransactionKey string, creationDate date, ingestedAt timestamp, loyaltyCardKey string, deliveryPlaceFunctionGlnKey string, "
    "saleTransactionLineList array<struct<departmentKey: string, saleAmountWithTax: int, saleUnitQuantity: int>>"
)


def _receipts(spark):
    """Made-up receipts: 300 that arrive once, one copied, one corrected, and
    one whose correction moves it to the next month."""
    one, two = datetime(2024, 3, 2), datetime(2024, 3, 5)
    row = lambda key, at, amount, month=3, card=None: (key, date(2024, month, 1), at, card, "G", [("D", amount, 1)])
    rows = [row(f"K{k}", one, k, card=f"C{k % 3}") for k in range(300)]
    rows += [row("copied", one, 1), row("copied", one, 1), row("corrected", one, 1), row("corrected", two, 2)]
    rows += [row("moved", one, 1), row("moved", two, 1, month=4)]
    return spark.createDataFrame(rows, SCHEMA)


def _amounts(df):
    return sorted((r["saleTransactionKey"], r["saleTransactionLineList"][0]["saleAmountWithTax"]) for r in df.collect())


def test_latest_versions(spark):
    once = [(f"K{k}", k) for k in range(300)]
    assert _amounts(latest_receipts(_receipts(spark))) == sorted([*once, ("copied", 1), ("corrected", 2), ("moved", 1)])
    march = latest_receipts(_receipts(spark), date(2024, 3, 1), date(2024, 3, 31))
    assert _amounts(march) == sorted([*once, ("copied", 1), ("corrected", 2)])


def test_receipts_that_arrive_once_are_not_shuffled(spark, scratch):
    _receipts(spark).write.parquet(f"{scratch}/receipts")
    plan = latest_receipts(spark.read.parquet(f"{scratch}/receipts"))._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("Union") : plan.index("row_number")]
    assert "BroadcastHashJoin" in single and "Window" not in single.split("\n   +-")[0]


def test_validation_finds_unknown_cards(spark):
    stores = spark.createDataFrame([("G",)], "gln string")
    holders = spark.createDataFrame([("C0",), ("C1",), ("C1",)], "loyaltyCardKey string")
    checked = receipt_validation(_receipts(spark), stores, holders).collect()
    assert len(checked) == 305
    assert {r["saleTransactionKey"] for r in checked if r["reasons"]} == {f"K{k}" for k in range(2, 300, 3)}
    assert all(r["reasons"] in ([], ["unknown_card"]) for r in checked)
