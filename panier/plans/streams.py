"""Streaming jobs: each consumes its source table as a stream until no new
file is left (an available-now trigger), then returns the table it keeps.

Progress and state live in a new folder of the shared checkpoint folder per
run; the kept tables live in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.tickets import TICKET_COLUMNS
from ..sources.schemas import TICKET_FACTS
from ..sources.sinks import read_table, scratch_path
from ..streaming.app import start_app_months_stream
from ..streaming.receipts import STORE_DAY_REVENUE, start_store_day_revenue_stream, start_ticket_facts_stream
from .context import LoyaltyRun
from .dimensions import APP_ACTIVE_MONTHS_SQL
from .tickets import LATEST_RECEIPTS_SQL, TICKET_FACTS_SQL


def stream_ticket_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket facts maintained from the receipt stream."""
    run = LoyaltyRun(spark, tables_dir)
    target = scratch_path(spark, "stream-ticket-facts")
    query = start_ticket_facts_stream(
        spark,
        run.sources.path("sale_receipts"),
        target,
        scratch_path(spark, "stream-ticket-facts-checkpoint"),
        run.stores,
        run.table("barcodes"),
        run.table("peripheral_activities"),
        run.card_households,
    )
    query.awaitTermination()
    return read_table(spark, target, TICKET_FACTS).select(TICKET_COLUMNS)


def stream_store_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and tickets per store GLN maintained from the receipt stream."""
    run = LoyaltyRun(spark, tables_dir)
    target = scratch_path(spark, "stream-store-day")
    query = start_store_day_revenue_stream(
        spark, run.sources.path("sale_receipts"), target, scratch_path(spark, "stream-store-day-checkpoint")
    )
    query.awaitTermination()
    return read_table(spark, target, STORE_DAY_REVENUE).select("store_gln", "day", "tickets", "lines", "revenue")


def stream_app_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App household-months maintained from the app activity stream."""
    run = LoyaltyRun(spark, tables_dir)
    target = scratch_path(spark, "stream-app-months")
    query = start_app_months_stream(
        spark,
        run.sources.path("app_activity"),
        run.table("app_users"),
        run.table("card_links"),
        run.table("card_holders"),
        run.as_of,
        target,
        scratch_path(spark, "stream-app-months-checkpoint"),
    )
    query.awaitTermination()
    return spark.read.schema("household_id string, month date").parquet(target)


# ---------------------------------------------------------------------------
# Reference SQL: once the whole table is consumed, each stream's table equals
# the batch result over the latest receipt versions.

STREAM_TICKET_FACTS_SQL = TICKET_FACTS_SQL
STREAM_APP_ACTIVE_MONTHS_SQL = APP_ACTIVE_MONTHS_SQL

STREAM_STORE_DAY_REVENUE_SQL = f"""
WITH latest AS ({LATEST_RECEIPTS_SQL}),
r AS (
  SELECT deliveryPlaceFunctionGlnKey AS store_gln, creationDate AS day,
    len(list_filter(saleTransactionLineList, lambda x: x.saleTransactionLineTypeCode = 'N')) AS n,
    list_sum(list_transform(list_filter(saleTransactionLineList, lambda x: x.saleTransactionLineTypeCode = 'N'),
                            lambda x: x.saleAmountWithTax)) AS rev
  FROM latest
)
SELECT store_gln, day, count(*) AS tickets, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines,
       CAST(sum(rev) AS DECIMAL(28,4)) AS revenue
FROM r GROUP BY 1, 2
"""
