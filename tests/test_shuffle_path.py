"""When dimensions are too large to broadcast, the shuffle-join plan gives
the same facts, even with one card holding a third of all receipts."""

from __future__ import annotations

from pyspark.sql import functions as F

from panier.plans.context import LoyaltyRun


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_shuffle_joins_match_broadcast_joins(spark, sf001, scratch):
    # Made-up skew: a third of the receipts move to one known card.
    hot = LoyaltyRun(spark, sf001).table("card_holders").where(F.col("householdKey").isNotNull()).first()["loyaltyCardKey"]
    receipts = LoyaltyRun(spark, sf001).table("sale_receipts")
    skewed = receipts.withColumn(
        "loyaltyCardKey",
        F.when(F.abs(F.hash("saleTransactionKey")) % 3 == 0, F.lit(hot)).otherwise(F.col("loyaltyCardKey")),
    )
    path = f"{scratch}/receipts"
    skewed.write.parquet(path)

    broadcast_run = LoyaltyRun(spark, sf001)
    broadcast_run.sources.overrides["sale_receipts"] = path
    expected_facts = _rows(broadcast_run.ticket_facts())
    expected_enriched = _rows(broadcast_run.enriched(broadcast_run.ticket_facts()))

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffle_run = LoyaltyRun(spark, sf001)
        shuffle_run.sources.overrides["sale_receipts"] = path
        facts = shuffle_run.ticket_facts()
        plan = facts._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert _rows(facts) == expected_facts
        assert _rows(shuffle_run.enriched(shuffle_run.ticket_facts())) == expected_enriched
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
