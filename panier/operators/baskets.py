"""Basket analysis: which products are on a receipt, and which sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import array_distinct_or_null
from ..functions.rules import DEFAULT_RULES, Rules
from .receipts import ARRIVAL, KEY, LINES, latest_receipts


def receipt_product_sets(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The distinct products of each receipt's latest version, in ascending
    order; NULL when it has none. Line lists are reduced to barcodes before
    the shuffle."""
    sold = F.filter(LINES, lambda x: (x["saleTransactionLineTypeCode"] == rules.normal_line_type) & x["barcode"].isNotNull())
    barcodes = F.array_sort(array_distinct_or_null(F.transform(sold, lambda x: x["barcode"])))
    latest = latest_receipts(receipts.select(KEY, ARRIVAL, "creationDate", barcodes.alias("products")))
    return latest.select(F.col(KEY).alias("ticket_id"), F.col("creationDate").alias("day"), "products")


def product_affinity(product_sets: DataFrame, per: int = 1000) -> DataFrame:
    """Pairs of products that at least one in `per` receipts holds together,
    with the confidence of each direction and the lift over chance.

    product_sets: as `receipt_product_sets` returns them; read three times, so
    pass a stored table. A pair is as frequent as that only if both products
    are, so receipts are cut to frequent products before pairs are formed.
    There are at most `per` times the average basket's size of those.
    """
    baskets = product_sets.where(F.col("products").isNotNull())
    n = baskets.count()
    enough = F.col("receipts") * per >= n
    items = baskets.select("ticket_id", F.explode("products").alias("barcode"))
    frequent = items.groupBy("barcode").agg(F.count("*").alias("receipts")).where(enough)
    kept = items.join(frequent, "barcode", "left_semi").groupBy("ticket_id").agg(F.array_sort(F.collect_list("barcode")).alias("products"))
    firsts = kept.select("products", F.posexplode("products").alias("at", "barcode_a"))
    pairs = firsts.select("barcode_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("barcode_b"))
    together = pairs.groupBy("barcode_a", "barcode_b").agg(F.count("*").alias("receipts")).where(enough)
    a = frequent.select(F.col("barcode").alias("barcode_a"), F.col("receipts").alias("receipts_a"))
    b = frequent.select(F.col("barcode").alias("barcode_b"), F.col("receipts").alias("receipts_b"))
    both, in_a, in_b = (F.col(c).cast("double") for c in ("receipts", "receipts_a", "receipts_b"))
    return together.join(a, "barcode_a").join(b, "barcode_b").select(
        "barcode_a",
        "barcode_b",
        "receipts_a",
        "receipts_b",
        F.col("receipts").alias("receipts_both"),
        (both / in_a).alias("confidence_ab"),
        (both / in_b).alias("confidence_ba"),
        (both * F.lit(float(n)) / (in_a * in_b)).alias("lift"),
    )
