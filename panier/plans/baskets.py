"""Jobs of the basket analysis, with the reference SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets as ops
from ..sources.sinks import stage
from .context import LoyaltyRun


def receipt_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct products of every receipt."""
    return ops.receipt_product_sets(LoyaltyRun(spark, tables_dir).table("sale_receipts"))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least one in a thousand receipts holds together."""
    return ops.product_affinity(stage(receipt_product_sets(spark, tables_dir), "product-sets"))


RECEIPT_PRODUCT_SETS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (saleTransactionKey) saleTransactionKey AS ticket_id, creationDate AS day, saleTransactionLineList AS lines
  FROM sale_receipts ORDER BY saleTransactionKey, ingestedAt DESC
),
l AS (SELECT ticket_id, unnest(lines) AS line FROM r),
p AS (
  SELECT ticket_id, list(DISTINCT line.barcode ORDER BY line.barcode) AS products
  FROM l WHERE line.saleTransactionLineTypeCode = 'N' AND line.barcode IS NOT NULL GROUP BY 1
)
SELECT ticket_id, day, products FROM r LEFT JOIN p USING (ticket_id)
"""

PRODUCT_AFFINITY_SQL = f"""
WITH s AS ({RECEIPT_PRODUCT_SETS_SQL}),
n AS (SELECT count(*) AS n FROM s WHERE products IS NOT NULL),
i AS (SELECT ticket_id, unnest(products) AS barcode FROM s),
c AS (SELECT barcode, count(*) AS receipts FROM i GROUP BY 1),
p AS (
  SELECT x.barcode AS barcode_a, y.barcode AS barcode_b, count(*) AS receipts_both
  FROM i x JOIN i y ON x.ticket_id = y.ticket_id AND x.barcode < y.barcode GROUP BY 1, 2
)
SELECT barcode_a, barcode_b, a.receipts AS receipts_a, b.receipts AS receipts_b, receipts_both,
  receipts_both / a.receipts AS confidence_ab, receipts_both / b.receipts AS confidence_ba,
  CAST(receipts_both AS DOUBLE) * n / (CAST(a.receipts AS DOUBLE) * b.receipts) AS lift
FROM p JOIN c a ON a.barcode = barcode_a JOIN c b ON b.barcode = barcode_b, n
WHERE receipts_both * 1000 >= n
"""
