"""Jobs over receipts and ticket facts: channel, core lines, facts, receipt
checks and the sales analyses built on the facts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..functions.rules import DEFAULT_RULES
from ..operators import receipts as receipt_ops
from ..operators import reconciliation
from ..operators import tickets as ticket_ops
from .context import LoyaltyRun
from .dimensions import CARD_HOUSEHOLDS_SQL, STORE_DIMENSION_SQL
from .warehouse import publish

# Default load time for the stale-day check: the end of the sales period.
DEFAULT_LOADED_AT = datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc)


def sales_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest receipt versions with their sales channel."""
    run = LoyaltyRun(spark, tables_dir)
    return ticket_ops.sales_channel(run.table("sale_receipts"), run.stores)


def core_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal sale lines of core departments over all sale days."""
    return LoyaltyRun(spark, tables_dir).core_sale_lines()


def ticket_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per ticket and household over all sale days."""
    return LoyaltyRun(spark, tables_dir).ticket_facts()


def peripheral_excluded_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal lines removed by the core-department filter."""
    run = LoyaltyRun(spark, tables_dir)
    return ticket_ops.peripheral_excluded_revenue(run.table("sale_receipts"), run.stores, run.table("peripheral_activities"))


def receipt_lines_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest receipts flattened to one row per sale line, written as the
    line table partitioned by sale day."""
    lines = receipt_ops.receipt_lines_flat(LoyaltyRun(spark, tables_dir).table("sale_receipts"))
    return publish(lines, "receipt_lines", ["day"], ttl_days=None)


def receipt_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each receipt key with copy and version counts."""
    return receipt_ops.receipt_latest_versions(LoyaltyRun(spark, tables_dir).table("sale_receipts"))


def late_receipt_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale days with receipts that arrived after the last full load."""
    return receipt_ops.late_receipt_days(LoyaltyRun(spark, tables_dir).table("sale_receipts"), DEFAULT_LOADED_AT)


def unknown_references_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipts and lines referencing unknown stores, cards or barcodes."""
    run = LoyaltyRun(spark, tables_dir)
    return receipt_ops.unknown_references_daily(
        run.table("sale_receipts"), run.stores, run.table("card_holders"), run.table("barcodes")
    )


def ticket_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered receipt line by sale day: loaded, left out and why, or
    counted more than once."""
    run = LoyaltyRun(spark, tables_dir)
    return reconciliation.ticket_load_reconciliation(
        run.table("sale_receipts"), run.stores, run.table("peripheral_activities"), run.card_households
    )


# ---------------------------------------------------------------------------
# Reference SQL.

LATEST_RECEIPTS_SQL = """
SELECT * FROM sale_receipts
QUALIFY row_number() OVER (PARTITION BY saleTransactionKey ORDER BY ingestedAt DESC) = 1
"""

_r = DEFAULT_RULES


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHANNEL_RECEIPTS_SQL = f"""
WITH stores AS ({STORE_DIMENSION_SQL}),
latest AS ({LATEST_RECEIPTS_SQL}),
ch AS (
  SELECT r.*, s.store, s.region, s.store_format,
    coalesce(pointOfSaleCode = '99' OR (pointOfSaleCode = '95' AND deliveryChainTypeKey = 'SUP')
      OR (pointOfSaleCode = '1' AND (recordSource = 'VJ' OR deliveryChainTypeKey = 'ECM')), false) AS drive
  FROM latest r JOIN stores s ON r.deliveryPlaceFunctionGlnKey = s.gln
)
SELECT ch.*, saleTransactionKey AS ticket_id, creationDate AS day, deliveryPlaceFunctionGlnKey AS store_gln,
  CASE WHEN drive AND businessServiceName <> 'CLCV' THEN '4- DRIVE'
       WHEN store_format = '1- HYPER' AND pointOfSaleCode NOT IN ({_in(_r.hyper_excluded_tills)})
            AND businessServiceName <> 'CLCV' THEN '1- HYPER'
       WHEN store_format = '2- MARKET' AND pointOfSaleCode NOT IN ({_in(_r.market_excluded_tills)})
            AND businessServiceName <> 'CLCV' THEN '2- MARKET'
       WHEN store_format = '3- PROXI' AND pointOfSaleCode NOT IN ({_in(_r.proxi_excluded_tills)})
            AND businessServiceName <> 'CLCV' THEN '3- PROXI'
       WHEN businessServiceName = 'CLCV' THEN '5- CLCV'
       ELSE '6- AUTRES' END AS channel,
  CASE WHEN drive AND recordSource IN ('VJ', 'TRD') THEN 'SUP' ELSE deliveryChainTypeKey END AS activity_chain
FROM ch
"""

SALES_CHANNEL_SQL = f"""
WITH c AS ({CHANNEL_RECEIPTS_SQL})
SELECT ticket_id, day, store_gln, store, region, store_format, channel, activity_chain FROM c
"""

NORMAL_LINES_SQL = f"""
WITH c AS ({CHANNEL_RECEIPTS_SQL}),
x AS (SELECT c.*, generate_subscripts(saleTransactionLineList, 1) AS line_no FROM c)
SELECT x.* EXCLUDE (saleTransactionLineList), CAST(line_no AS INTEGER) AS line_no_int,
  struct_extract(saleTransactionLineList[line_no], 'barcode') AS barcode,
  struct_extract(saleTransactionLineList[line_no], 'departmentKey') AS department,
  struct_extract(saleTransactionLineList[line_no], 'saleTransactionLineTypeCode') AS line_type,
  struct_extract(saleTransactionLineList[line_no], 'saleAmountWithTax') AS amount,
  struct_extract(saleTransactionLineList[line_no], 'saleUnitQuantity') AS quantity,
  struct_extract(saleTransactionLineList[line_no], 'immediateRewardAmountWithTax') AS reward_now,
  struct_extract(saleTransactionLineList[line_no], 'deferredRewardAmountWithTax') AS reward_deferred
FROM x
"""

CORE_LINES_SQL = f"""
WITH n AS ({NORMAL_LINES_SQL}),
core AS (
  SELECT n.* FROM n JOIN peripheral_activities a
    ON a.chainTypeKey = n.activity_chain AND a.departmentKey = n.department
   AND n.day BETWEEN a.beginDate AND a.endDate AND a.peripheralActivityFlag = false
  WHERE n.line_type = 'N'
)
SELECT core.*, coalesce(b.brandtypekey = 'C', false) AS is_own,
  coalesce(struct_extract(b.structHyp, 'hypSectorKey') IN ({_in(_r.food_hyp_sectors)})
           AND b.sectorKey IN ({_in(_r.food_sectors)}), false) AS is_food
FROM core LEFT JOIN barcodes b ON core.barcode = b.barcode
"""

CORE_SALE_LINES_SQL = f"""
WITH l AS ({CORE_LINES_SQL})
SELECT ticket_id, day, store, region, channel, line_no_int AS line_no, barcode, department, amount, quantity,
       reward_now, reward_deferred, is_own, is_food
FROM l
"""

_units_all = "CASE WHEN amount < 0 AND quantity > 0 THEN -quantity ELSE quantity END"
_units_scoped = "CASE WHEN amount > 0 AND quantity > 0 THEN quantity WHEN amount < 0 AND quantity > 0 THEN -quantity ELSE 0 END"


def _dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,4))"


TICKET_FACTS_SQL = f"""
WITH l AS ({CORE_LINES_SQL}),
card_hh AS ({CARD_HOUSEHOLDS_SQL})
SELECT ticket_id, day, h.household_id, loyaltyCardKey AS card_key, channel, store, region, store_gln,
  pointOfSaleCode AS till, substring(saleTransactionOperationalKey, 4, 2) AS till_trx_id,
  {_dec('sum(amount)')} AS revenue,
  {_dec(f'sum({_units_all})')} AS units,
  {_dec('sum(CASE WHEN is_own THEN amount ELSE 0 END)')} AS revenue_own,
  {_dec(f'sum(CASE WHEN is_own THEN {_units_scoped} ELSE 0 END)')} AS units_own,
  {_dec('sum(CASE WHEN is_food THEN amount ELSE 0 END)')} AS revenue_food,
  {_dec(f'sum(CASE WHEN is_food THEN {_units_scoped} ELSE 0 END)')} AS units_food,
  {_dec('sum(CASE WHEN is_own AND is_food THEN amount ELSE 0 END)')} AS revenue_food_own,
  {_dec(f'sum(CASE WHEN is_own AND is_food THEN {_units_scoped} ELSE 0 END)')} AS units_food_own,
  {_dec('sum(reward_now)')} AS reward_now,
  {_dec('sum(reward_deferred)')} AS reward_deferred
FROM l LEFT JOIN card_hh h ON l.loyaltyCardKey = h.card_key
GROUP BY ALL
"""

PERIPHERAL_EXCLUDED_REVENUE_SQL = f"""
WITH n AS ({NORMAL_LINES_SQL})
SELECT CAST(date_trunc('month', day) AS DATE) AS month, activity_chain, department, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS revenue
FROM n
WHERE line_type = 'N' AND NOT EXISTS (
  SELECT 1 FROM peripheral_activities a
  WHERE a.chainTypeKey = n.activity_chain AND a.departmentKey = n.department
    AND n.day BETWEEN a.beginDate AND a.endDate AND a.peripheralActivityFlag = false)
GROUP BY 1, 2, 3
"""

# Numbers the copies of each receipt version, then counts what the joins of the
# ticket facts make of every line.
TICKET_LOAD_RECONCILIATION_SQL = f"""
WITH stores AS ({STORE_DIMENSION_SQL}),
card_hh AS ({CARD_HOUSEHOLDS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY saleTransactionKey, ingestedAt) AS copy,
    max(ingestedAt) OVER (PARTITION BY saleTransactionKey) AS newest,
    CASE WHEN (pointOfSaleCode = '99' OR (pointOfSaleCode = '95' AND deliveryChainTypeKey = 'SUP')
               OR (pointOfSaleCode = '1' AND (recordSource = 'VJ' OR deliveryChainTypeKey = 'ECM')))
              AND recordSource IN ('VJ', 'TRD') THEN 'SUP' ELSE deliveryChainTypeKey END AS chain
  FROM sale_receipts
),
lines AS (SELECT n.* EXCLUDE (saleTransactionLineList), unnest(saleTransactionLineList) AS line FROM numbered n),
counted AS (
  SELECT creationDate AS day, copy, ingestedAt = newest AS latest, struct_extract(line, 'saleTransactionLineTypeCode') AS type,
    struct_extract(line, 'saleAmountWithTax') AS amount,
    (SELECT count(*) FROM stores s WHERE s.gln = deliveryPlaceFunctionGlnKey) AS n_stores,
    (SELECT count(*) FROM peripheral_activities a WHERE a.chainTypeKey = chain AND a.departmentKey = struct_extract(line, 'departmentKey')
       AND creationDate BETWEEN a.beginDate AND a.endDate AND a.peripheralActivityFlag = false) AS n_activities,
    greatest(1, (SELECT count(*) FROM card_hh c WHERE c.card_key = loyaltyCardKey)) AS n_links
  FROM lines
),
judged AS (
  SELECT *, CASE WHEN copy > 1 THEN 'replay' WHEN NOT latest THEN 'superseded' WHEN n_stores = 0 THEN 'unknown_store'
    WHEN type IS DISTINCT FROM 'N' THEN 'other_type' WHEN n_activities = 0 THEN 'no_core_activity' ELSE 'loaded' END AS outcome
  FROM counted
),
parts AS (
  SELECT day, outcome, 1 AS n, amount FROM judged
  UNION ALL
  SELECT day, 'repeated', n_stores * n_activities * n_links - 1, amount FROM judged
  WHERE outcome = 'loaded' AND n_stores * n_activities * n_links > 1
)
SELECT day, outcome, CAST(sum(n) AS BIGINT) AS lines, CAST(coalesce(sum(n * amount), 0) AS DECIMAL(28,4)) AS amount
FROM parts GROUP BY 1, 2
"""

RECEIPT_LINES_FLAT_SQL = f"""
WITH latest AS ({LATEST_RECEIPTS_SQL}),
x AS (SELECT latest.*, generate_subscripts(saleTransactionLineList, 1) AS pos FROM latest)
SELECT saleTransactionKey AS ticket_id, CAST(pos AS INTEGER) AS line_no, creationDate AS day,
  loyaltyCardKey AS card_key, pointOfSaleCode AS till, deliveryChainTypeKey AS chain,
  deliveryPlaceFunctionGlnKey AS store_gln, recordSource AS source, businessServiceName AS service,
  struct_extract(saleTransactionLineList[pos], 'barcode') AS barcode,
  struct_extract(saleTransactionLineList[pos], 'departmentKey') AS department,
  struct_extract(saleTransactionLineList[pos], 'saleTransactionLineTypeCode') AS line_type,
  struct_extract(saleTransactionLineList[pos], 'saleAmountWithTax') AS amount,
  struct_extract(saleTransactionLineList[pos], 'saleUnitQuantity') AS quantity,
  struct_extract(saleTransactionLineList[pos], 'immediateRewardAmountWithTax') AS reward_now,
  struct_extract(saleTransactionLineList[pos], 'deferredRewardAmountWithTax') AS reward_deferred
FROM x
"""

RECEIPT_LATEST_VERSIONS_SQL = """
WITH latest AS (
  SELECT saleTransactionKey, creationDate, ingestedAt, trxSalesFlag,
         coalesce(len(saleTransactionLineList), 0) AS line_count
  FROM sale_receipts
  QUALIFY row_number() OVER (PARTITION BY saleTransactionKey ORDER BY ingestedAt DESC) = 1
),
counts AS (
  SELECT saleTransactionKey, count(*) AS copies, count(DISTINCT ingestedAt) AS versions
  FROM sale_receipts GROUP BY 1
)
SELECT l.saleTransactionKey AS ticket_id, creationDate AS day, ingestedAt AS ingested_at,
       trxSalesFlag AS sales_flag, CAST(line_count AS INTEGER) AS line_count, copies, versions
FROM latest l JOIN counts c USING (saleTransactionKey)
"""

LATE_RECEIPT_DAYS_SQL = f"""
SELECT creationDate AS day, count(*) AS late_rows, count(DISTINCT saleTransactionKey) AS late_tickets,
       min(ingestedAt) AS first_arrival, max(ingestedAt) AS last_arrival
FROM sale_receipts WHERE ingestedAt > TIMESTAMPTZ '{DEFAULT_LOADED_AT.isoformat()}'
GROUP BY 1
"""

UNKNOWN_REFERENCES_DAILY_SQL = f"""
WITH stores AS ({STORE_DIMENSION_SQL}),
latest AS ({LATEST_RECEIPTS_SQL}),
r AS (
  SELECT creationDate AS day, count(*) AS receipts,
    count(*) FILTER (WHERE deliveryPlaceFunctionGlnKey IS NULL
                     OR deliveryPlaceFunctionGlnKey NOT IN (SELECT gln FROM stores WHERE gln IS NOT NULL))
      AS unknown_store,
    count(*) FILTER (WHERE loyaltyCardKey IS NOT NULL
                     AND loyaltyCardKey NOT IN (SELECT loyaltyCardKey FROM card_holders)) AS unknown_card
  FROM latest GROUP BY 1
),
l AS (
  SELECT creationDate AS day, count(*) AS lines,
    count(*) FILTER (WHERE struct_extract(x, 'barcode') IS NULL
                     OR struct_extract(x, 'barcode') NOT IN (SELECT barcode FROM barcodes)) AS unknown_barcode
  FROM latest, unnest(saleTransactionLineList) u(x) GROUP BY 1
)
SELECT r.day, receipts, unknown_store, unknown_card, coalesce(lines, 0) AS lines,
       coalesce(unknown_barcode, 0) AS unknown_barcode
FROM r LEFT JOIN l USING (day)
"""
