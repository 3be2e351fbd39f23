"""Comparisons of sales between years: households that change channel, prices, and
stores that were open throughout."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_years, reporting_dates
from ..functions.numeric import ratio
from ..functions.rules import DEFAULT_RULES, Rules
from .analytics import card_sales

NO_CHANNEL = "none"


def _revenue(condition: Column, revenue: str = "revenue") -> Column:
    """Revenue of the rows that meet the condition, 0 when none."""
    return F.coalesce(F.sum(F.when(condition, F.col(revenue))), F.lit(0)).cast("decimal(28,4)")


def channel_migration(facts: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Households by their main channel in the previous rolling year and in
    the current one, with their revenue in both. The main channel is the one
    with the most revenue, 'none' for a household without tickets there."""
    middle = add_years(as_of, -1)
    later = F.col("day") > F.lit(middle)
    in_years = F.col("day").between(F.lit(add_years(as_of, -2) + timedelta(days=1)), F.lit(as_of))
    by_channel = card_sales(facts, rules).where(in_years).groupBy("household_id", "channel").agg(
        F.count_if(~later).alias("tickets_before"),
        F.count_if(later).alias("tickets_after"),
        _revenue(~later).alias("before"),
        _revenue(later).alias("after"),
    )

    def main(window: str) -> Column:
        best = F.min(F.when(F.col(f"tickets_{window}") > 0, F.struct((-F.col(window)).alias("least"), "channel")))
        return F.coalesce(best["channel"], F.lit(NO_CHANNEL))

    households = by_channel.groupBy("household_id").agg(
        main("before").alias("from_channel"), main("after").alias("to_channel"), F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    return households.groupBy("from_channel", "to_channel").agg(
        F.count("*").alias("households"),
        F.sum("before").cast("decimal(28,4)").alias("revenue_before"),
        F.sum("after").cast("decimal(28,4)").alias("revenue_after"),
    )


def comparison_periods(as_of: date) -> list[tuple[str, int, date, date]]:
    """(period, years_back, first day, last day) of last month and of the year
    up to its end, each for three years. In January there is no year to date."""
    r = reporting_dates(as_of)
    spans = [("MONTH", r.last_month_start, r.last_month_end), ("YTD", r.year_start, r.last_month_end)]
    return [(name, back, add_years(lo, -back), add_years(hi, -back)) for name, lo, hi in spans if lo <= hi for back in range(3)]


def comparable_store_sales(facts: DataFrame, as_of: date) -> DataFrame:
    """Revenue per period, year and region, of all stores and of those that
    had tickets in all three years, with the growth of the latter."""
    periods = comparison_periods(as_of)
    spans = F.array(*(F.struct(F.lit(p).alias("period"), F.lit(b).alias("years_back"), F.lit(lo).alias("start_day"), F.lit(hi).alias("end_day")) for p, b, lo, hi in periods))
    days = facts.groupBy("store_gln", "store", "region", "day").agg(F.sum("revenue").alias("revenue"))
    spread = days.select("*", F.explode(F.filter(spans, lambda s: F.col("day").between(s["start_day"], s["end_day"]))).alias("span"))
    stores = spread.groupBy("store_gln", "store", "region", "span").agg(F.sum("revenue").alias("revenue")).select("*", "span.*")
    years = F.count("*").over(Window.partitionBy("store_gln", "store", "region", "period"))
    regions = stores.withColumn("comparable", years == 3).groupBy("period", "years_back", "region", "start_day", "end_day").agg(
        F.count("*").alias("stores"),
        F.count_if("comparable").alias("comparable_stores"),
        _revenue(F.lit(True)).alias("revenue"),
        _revenue(F.col("comparable")).alias("comparable_revenue"),
    )
    # Where a year is missing, no store is comparable and the next one is 0.
    earlier = F.lead("comparable_revenue").over(Window.partitionBy("period", "region").orderBy("years_back"))
    growth = ratio(F.col("comparable_revenue") - earlier, earlier, 4, 20, zero_when_undefined=False)
    return regions.select(
        "period", "years_back", "region", "start_day", "end_day", "stores", "comparable_stores", "revenue", "comparable_revenue", growth.alias("comparable_growth")
    )


def like_for_like_prices(lines: DataFrame) -> DataFrame:
    """Each department's prices against the same month last year, with the
    effect of a changed product mix told apart.

    The price index compares products sold in both months at last year's
    quantities, so it moves with prices alone. What else changed the average
    unit price is the mix index. lines: as `core_sale_lines` returns them.
    Months in which no product can be compared have no row.
    """
    sold = lines.where("barcode IS NOT NULL AND amount > 0 AND quantity > 0")
    products = sold.groupBy(F.trunc("day", "month").alias("month"), "department", "barcode").agg(
        F.sum("amount").cast("double").alias("amount"), F.sum("quantity").cast("double").alias("quantity")
    )
    number = F.year("month") * 12 + F.month("month")

    def year_before(column: Column | str, *keys: str) -> Column:
        return F.max(column).over(Window.partitionBy(*keys).orderBy(number).rangeBetween(-12, -12))

    compared = products.withColumn("earlier", year_before(F.struct("amount", "quantity"), "department", "barcode"))
    amount, quantity = F.col("amount"), F.col("quantity")
    old_amount, old_quantity = F.col("earlier.amount"), F.col("earlier.quantity")
    matched = F.col("earlier").isNotNull()
    departments = compared.groupBy("month", "department").agg(
        F.count_if(matched).alias("products"),
        (F.sum(F.when(matched, amount)) / F.sum(amount)).alias("coverage"),
        (F.sum(amount / quantity * old_quantity) / F.sum(old_amount / old_quantity * old_quantity)).alias("price_index"),
        (F.sum(amount) / F.sum(quantity)).alias("unit_price"),
    )
    indexed = departments.withColumn("unit_price_index", F.col("unit_price") / year_before("unit_price", "department"))
    return indexed.where("products > 0").select(
        "month", "department", "products", "coverage", "price_index", "unit_price_index", (F.col("unit_price_index") / F.col("price_index")).alias("mix_index")
    )
