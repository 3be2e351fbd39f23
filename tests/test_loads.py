"""Range loads, merges and partial refreshes leave one correct copy."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panier.operators.cells import CELL_COLUMNS
from panier.operators.tickets import TICKET_COLUMNS
from panier.plans.context import LoyaltyRun
from panier.plans.loads import load_tickets, merge_tickets, refresh_cell_months
from panier.sources.schemas import MONTHLY_CELLS, TICKET_FACTS
from panier.sources.sinks import append_rows, read_properties, read_table, replace_table, write_clustered


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_loading_a_range_twice_leaves_one_copy(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    target = os.path.join(scratch, "facts")
    start, end = date(2024, 3, 1), date(2024, 3, 31)
    load_tickets(run, target, start, end)
    load_tickets(run, target, start, end)
    loaded = read_table(spark, target, TICKET_FACTS).select(TICKET_COLUMNS)
    assert _rows(loaded) == _rows(run.ticket_facts(start, end))


def test_days_outside_the_range_are_untouched_and_emptied_days_are_cleared(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    target = os.path.join(scratch, "facts")
    load_tickets(run, target, date(2024, 1, 1), date(2024, 4, 30))
    before_april = read_table(spark, target, TICKET_FACTS).where(F.col("day") < F.lit(date(2024, 4, 1)))
    expected_outside = _rows(before_april)
    # The receipts of one April day disappear from the source.
    gone = date(2024, 4, 10)
    trimmed_path = os.path.join(scratch, "receipts")
    run.table("sale_receipts").where(F.col("creationDate") != F.lit(gone)).write.parquet(trimmed_path)
    trimmed = LoyaltyRun(spark, sf001)
    trimmed.sources.overrides["sale_receipts"] = trimmed_path
    load_tickets(trimmed, target, date(2024, 4, 1), date(2024, 4, 30))
    table = read_table(spark, target, TICKET_FACTS)
    assert table.where(F.col("day") == F.lit(gone)).count() == 0
    assert _rows(table.where(F.col("day") < F.lit(date(2024, 4, 1)))) == expected_outside
    april = table.where(F.col("day") >= F.lit(date(2024, 4, 1))).select(TICKET_COLUMNS)
    assert _rows(april) == _rows(trimmed.ticket_facts(date(2024, 4, 1), date(2024, 4, 30)))


def test_merging_new_arrivals_equals_a_full_rebuild_and_reruns_change_nothing(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    target = os.path.join(scratch, "facts")
    since = datetime(2025, 6, 1, tzinfo=timezone.utc)
    until = datetime(2026, 12, 31, tzinfo=timezone.utc)
    receipts = run.table("sale_receipts")
    from panier.operators.tickets import ticket_facts

    dims = (run.stores, run.table("barcodes"), run.table("peripheral_activities"), run.card_households)
    initial = ticket_facts(receipts.where(F.col("ingestedAt") <= F.lit(since)), *dims)
    initial.select([f.name for f in TICKET_FACTS.fields]).write.partitionBy("day").parquet(target)
    merge_tickets(run, target, since, until)
    merged = _rows(read_table(spark, target, TICKET_FACTS).select(TICKET_COLUMNS))
    assert merged == _rows(run.ticket_facts())
    merge_tickets(run, target, since, until)
    assert _rows(read_table(spark, target, TICKET_FACTS).select(TICKET_COLUMNS)) == merged
    # An older window must not bring older versions of its receipts back.
    merge_tickets(run, target, datetime(2025, 1, 1, tzinfo=timezone.utc), since)
    assert _rows(read_table(spark, target, TICKET_FACTS).select(TICKET_COLUMNS)) == merged
    assert read_properties(spark, target)["ingested_until"].startswith("2026-12-31")


def test_incremental_cells_replace_only_chosen_months(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    target = os.path.join(scratch, "cells")
    full = replace_table(run.monthly_cells(), target, None, ["month"])
    others_before = _rows(full.where(F.col("month") != F.lit(date(2025, 11, 1))).select(CELL_COLUMNS))
    months = [date(2025, 11, 1)]
    refreshed = refresh_cell_months(run, target, months).select(CELL_COLUMNS)
    expected = run.monthly_cells(ranges=[(date(2025, 11, 1), date(2025, 11, 30))])
    assert _rows(refreshed) == _rows(expected)
    table = read_table(spark, target, MONTHLY_CELLS).select(CELL_COLUMNS)
    assert _rows(table.where(F.col("month") != F.lit(date(2025, 11, 1)))) == others_before
    after_first = _rows(table)
    refresh_cell_months(run, target, months)
    assert _rows(read_table(spark, target, MONTHLY_CELLS).select(CELL_COLUMNS)) == after_first


def test_a_busy_day_is_written_by_several_tasks(spark):
    sales = spark.range(20_000).select("id", F.lit(date(2025, 1, 1)).alias("day"), F.lit("store").alias("store"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = write_clustered(sales, ["day"], ["store"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 5_000


def test_appended_rows_take_the_types_of_the_table(spark, scratch):
    target = os.path.join(scratch, "typed")
    schema = StructType([StructField("store", StringType()), StructField("tickets", LongType())])
    append_rows(spark.createDataFrame([(1, "a"), (None, "b")], "tickets int, store string"), target, schema)
    append_rows(spark.createDataFrame([("c", "3")], "store string, tickets string"), target, schema)
    assert _rows(read_table(spark, target, schema)) == [("a", "1"), ("b", "None"), ("c", "3")]
