"""Streams stopped and restarted part-way end with the batch results."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panier.operators.tickets import TICKET_COLUMNS
from panier.plans.context import LoyaltyRun
from panier.sources.schemas import TICKET_FACTS
from panier.sources.sinks import read_table
from panier.streaming.app import start_app_months_stream
from panier.streaming.receipts import (
    STORE_DAY_REVENUE,
    TicketFactsUpdater,
    VersionLog,
    receipt_summary,
    start_store_day_revenue_stream,
    start_ticket_facts_stream,
    store_day_revenue,
)
from panier.operators.receipts import latest_receipts


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _split_by_arrival(src: str, column: str, parts: int) -> list[str]:
    """Writes the table as `parts` files in arrival order; returns their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
    folder = tempfile.mkdtemp(prefix="panier-chunks-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _feed(paths, source_dir):
    for p in paths:
        with open(p, "rb") as fin, open(os.path.join(source_dir, os.path.basename(p)), "wb") as fout:
            fout.write(fin.read())


def test_ticket_facts_stream_survives_restart(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    chunks = _split_by_arrival(f"{sf001}/sale_receipts.parquet", "ingestedAt", 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")
    dims = (run.stores, run.table("barcodes"), run.table("peripheral_activities"), run.card_households)
    _feed(chunks[:2], source)
    start_ticket_facts_stream(spark, source, target, checkpoint, *dims, max_files_per_trigger=1).awaitTermination()
    _feed(chunks[2:], source)
    start_ticket_facts_stream(spark, source, target, checkpoint, *dims, max_files_per_trigger=1).awaitTermination()
    streamed = read_table(spark, target, TICKET_FACTS).select(TICKET_COLUMNS)
    assert _rows(streamed) == _rows(run.ticket_facts())


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    target = os.path.join(scratch, "facts")
    updater = TicketFactsUpdater(
        os.path.join(scratch, "state"), target, run.stores, run.table("barcodes"),
        run.table("peripheral_activities"), run.card_households, compact_every=2,
    )
    receipts = run.table("sale_receipts")
    first = receipts.where(F.col("ingestedAt") < F.lit("2024-06-01"))
    middle = receipts.where((F.col("ingestedAt") >= F.lit("2024-06-01")) & (F.col("ingestedAt") < F.lit("2025-03-01")))
    last = receipts.where(F.col("ingestedAt") >= F.lit("2025-03-01"))
    updater(first, 1)
    updater(middle, 2)  # compacts the version log into a snapshot
    updater(last, 3)
    once = _rows(read_table(spark, target, TICKET_FACTS))
    updater(last, 3)
    assert _rows(read_table(spark, target, TICKET_FACTS)) == once
    assert sorted(once) == _rows(run.ticket_facts().select([f.name for f in TICKET_FACTS.fields]))


def test_outdated_receipts_are_left_out_without_copying_whole_ones(spark, scratch):
    # Receipts made up for the test: A comes again in an older version.
    rows = [("A", date(2024, 1, 1), datetime(2024, 1, 2)), ("B", date(2024, 1, 3), datetime(2024, 1, 4)), ("B", date(2024, 1, 5), datetime(2024, 1, 6))]
    batch = spark.createDataFrame(rows, "saleTransactionKey string, creationDate date, ingestedAt timestamp")
    log = VersionLog(os.path.join(scratch, "versions"))
    log.record(spark.createDataFrame([("A", datetime(2024, 2, 1), date(2024, 1, 9))], "ticket_id string, ingested_at timestamp, day date"), 1)
    receipts, versions, days = log.changes(batch)
    assert [r[0] for r in receipts.select("saleTransactionKey").collect()] == ["B", "B"]
    assert [tuple(r) for r in versions.collect()] == [("B", datetime(2024, 1, 6), date(2024, 1, 5))]
    assert days == [date(2024, 1, 5)]
    assert "Exchange hashpartitioning" not in receipts._jdf.queryExecution().executedPlan().toString()


def test_store_day_revenue_stream_survives_restart(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    chunks = _split_by_arrival(f"{sf001}/sale_receipts.parquet", "ingestedAt", 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(chunks[:1], source)
    start_store_day_revenue_stream(spark, source, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    _feed(chunks[1:], source)
    start_store_day_revenue_stream(spark, source, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    cols = ["store_gln", "day", "tickets", "lines", "revenue"]
    streamed = read_table(spark, target, STORE_DAY_REVENUE).select(cols)
    expected = store_day_revenue(receipt_summary(latest_receipts(run.table("sale_receipts")))).select(cols)
    assert _rows(streamed) == _rows(expected)


def test_app_months_stream_takes_the_oldest_activity_last(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    chunks = _split_by_arrival(f"{sf001}/app_activity.parquet", "date", 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    args = (run.table("app_users"), run.table("card_links"), run.table("card_holders"), run.as_of, target, checkpoint)
    _feed(chunks[1:], source)
    start_app_months_stream(spark, source, *args, max_files_per_trigger=1).awaitTermination()
    _feed(chunks[:1], source)
    start_app_months_stream(spark, source, *args, max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.schema("household_id string, month date").parquet(target)
    assert streamed.count() == streamed.distinct().count()
    assert _rows(streamed) == _rows(run.app_active_months)
