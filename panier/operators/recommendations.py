"""Products to offer each household, learned from what all households buy."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, Rules
from ..sources.sinks import stage
from .analytics import global_positions
from .receipts import latest_receipts
from .tickets import channel_receipts, core_lines_of, household_lookup


def household_purchases(
    receipts: DataFrame, stores: DataFrame, barcodes: DataFrame, activities: DataFrame, card_households: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """How many tickets of each household hold each product; returned goods
    don't count."""
    core = core_lines_of(channel_receipts(latest_receipts(receipts), stores, rules), barcodes, activities, rules)
    bought = core.where("loyaltyCardKey IS NOT NULL AND barcode IS NOT NULL AND amount > 0").select("loyaltyCardKey", "ticket_id", "barcode")
    # A ticket has one card, so the tickets of a household's cards add up.
    by_card = bought.groupBy("loyaltyCardKey", "barcode").agg(F.count_distinct("ticket_id").alias("tickets"))
    known = by_card.join(household_lookup(card_households), F.col("loyaltyCardKey") == F.col("_card"))
    return known.groupBy("household_id", "barcode").agg(F.sum("tickets").alias("tickets"))


def household_product_recommendations(purchases: DataFrame, n: int = 10, rank: int = 16, iterations: int = 10, seed: int = 1) -> DataFrame:
    """The `n` products that each household is likeliest to want among those it
    has never bought, best first; fewer if fewer are left.

    purchases: (household_id, barcode, tickets), one row for each pair. The
    household × product matrix is factorised with purchases as implicit
    feedback. A household that bought b products finds its n new ones among
    its best n + b, so households are scored in groups of similar b, each
    group twice as wide as the one before. That misses no product and keeps
    the lists of ordinary households short.
    """
    purchases = stage(purchases, "purchases")
    sizes = purchases.groupBy("household_id").agg(F.count("*").alias("bought"))
    households = stage(global_positions(sizes, [F.col("household_id")], "user").withColumn("user", F.col("user").cast("int")), "households")
    products = stage(global_positions(purchases.select("barcode").distinct(), [F.col("barcode")], "item").withColumn("item", F.col("item").cast("int")), "products")
    most = households.agg(F.max("bought")).first()[0]
    if most is None:
        return purchases.select("household_id", F.lit(1).alias("rank"), "barcode", F.lit(0.0).alias("score"))
    ratings = stage(purchases.join(households, "household_id").join(products, "barcode").select("user", "item", "tickets"), "ratings")
    model = ALS(rank=rank, maxIter=iterations, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="tickets", seed=seed).fit(ratings)
    below, width, best = 0, 32, None
    while below < most:
        group = households.where((F.col("bought") > below) & (F.col("bought") <= width)).select("user")
        scored = model.recommendForUserSubset(group, n + width)
        best = scored if best is None else best.union(scored)
        below, width = width, 2 * width
    new = best.select("user", F.inline("recommendations")).join(ratings, ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    top = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.join(households, "user").join(products, "item").select("household_id", "rank", "barcode", F.col("rating").cast("double").alias("score"))
