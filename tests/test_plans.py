"""Physical plans of the fact path: filters reach the scans, partitions are
pruned, and no Python UDF or Cartesian product appears."""

from __future__ import annotations

import os
from datetime import date

from panier.plans.context import LoyaltyRun
from panier.plans.loads import load_tickets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_read_from_a_table(spark, sf01):
    from panier.operators.households import subscription_periods

    run, cutoff = LoyaltyRun(spark, sf01), date(2025, 3, 31)
    periods = lambda c: subscription_periods(run.table("subscriptions"), run.card_households, run.as_of, c)
    from_table = periods(spark.createDataFrame([(cutoff,)], "loaded_until date").scalar())
    assert "Subquery" in from_table._jdf.queryExecution().executedPlan().toString()
    rows = sorted(periods(cutoff).collect(), key=str)
    assert rows and rows == sorted(from_table.collect(), key=str) and len(rows) < periods(None).count()


def test_range_load_pushes_the_day_range_into_the_receipt_scan(spark, sf001):
    plan = _plan(LoyaltyRun(spark, sf001).ticket_facts(date(2024, 3, 1), date(2024, 3, 31)))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "sale_receipts" in line]
    assert scans
    assert any("GreaterThanOrEqual(creationDate,2024-03-01)" in line for line in scans)


def test_fact_path_has_no_python_udf_and_no_cartesian_product(spark, sf001):
    run = LoyaltyRun(spark, sf001)
    for df in (run.ticket_facts(), run.enriched(run.ticket_facts()), run.monthly_cells(enriched=run.enriched(run.ticket_facts()))):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_reading_loaded_facts_prunes_day_partitions(spark, sf001, scratch):
    target = os.path.join(scratch, "facts")
    load_tickets(LoyaltyRun(spark, sf001), target, date(2024, 3, 1), date(2024, 4, 30))
    run = LoyaltyRun(spark, sf001, facts_table=target)
    facts = run.ticket_facts(date(2024, 4, 1), date(2024, 4, 30))
    plan = _plan(facts)
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-04-01" in plan
    assert facts.count() == LoyaltyRun(spark, sf001).ticket_facts(date(2024, 4, 1), date(2024, 4, 30)).count()


def test_lines_become_tickets_without_a_shuffle(spark, sf001):
    """Also where the files of stores and products are too large for Spark to broadcast them by itself."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        run = LoyaltyRun(spark, sf001)
        plan = _plan(run.core_sale_lines().groupBy("ticket_id").count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
