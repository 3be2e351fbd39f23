"""Reading the sales cube: a check of its subtotals, and what drives the change
of each group's revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_label
from ..functions.rules import CELL_MEASURES, DEFAULT_RULES, Rules


def cube_subtotal_check(cube: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether store rows add up to each subtotal of the cube.

    One row per subtotal that the cube has or lacks: `failed` names the
    measures that differ from the store rows' sum, and `households` if it is
    below the greatest store's or above their sum. A NULL on either side
    fails. Store rows are summed per subtotal before they meet it.
    """
    keys = ["period", "ref_date", "channel", "region", "customer"]
    is_total = F.col("store") == rules.all_stores
    beneath = F.array(
        F.struct(F.lit(rules.all_channels).alias("channel"), F.lit(rules.all_regions).alias("region")),
        F.struct("channel", F.lit(rules.all_regions).alias("region")),
        F.struct("channel", "region"),
    )
    stores = cube.where(~is_total).withColumn("above", F.explode(beneath)).withColumns({"channel": F.col("above.channel"), "region": F.col("above.region")})

    def whole(m: str) -> Column:
        return F.when(F.count(m) == F.count("*"), F.sum(m))

    sums = stores.groupBy(keys).agg(F.count("*").alias("store_rows"), F.max("households").alias("most"), *(whole(m).alias(f"stores_{m}") for m in [*CELL_MEASURES, "households"]))
    both = cube.where(is_total).drop("store").join(sums, keys, "full")
    holds = {m: F.col(m) == F.col(f"stores_{m}") for m in CELL_MEASURES}
    holds["households"] = F.col("households").between(F.col("most"), F.col("stores_households"))
    failed = F.array_compact(F.array(*(F.when(~F.coalesce(holds[m], F.lit(False)), F.lit(m)) for m in sorted(holds))))
    level = F.when(F.col("channel") == rules.all_channels, 0).when(F.col("region") == rules.all_regions, 1).otherwise(2)
    return both.select(
        *keys,
        level.alias("level"),
        F.coalesce("store_rows", F.lit(0)).alias("store_rows"),
        "revenue_all",
        F.col("stores_revenue_all").cast("decimal(28,4)").alias("stores_revenue_all"),
        failed.alias("failed"),
    )


def _cents(amount: Column, by: Column) -> Column:
    """amount ÷ by to the cent, halves away from zero, in whole numbers, so
    that it is exact. amount: in ten-thousandths; by: above 0."""
    twice, double = (F.abs(amount) * 2 + by * 100).cast("decimal(38,0)"), (by * 200).cast("decimal(38,0)")
    cents = ((twice - twice % double) / double).cast("decimal(24,0)")
    return (F.sign(amount).cast("decimal(1,0)") * cents * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)")


def revenue_change_drivers(cube: DataFrame, as_of: date) -> DataFrame:
    """Splits each group's change of card revenue against the year before into
    the parts due to households, to visits per household and to the basket.

    The parts follow one another: households change at last year's revenue
    per household, then visits at last year's basket, then the basket. They
    are NULL where a year is missing or has no households or tickets. Months
    after the reporting date's are left out.
    """
    keys = ["period", "channel", "region", "store", "customer"]
    year = F.year("ref_date")
    in_time = ~F.col("period").startswith("M-") | (F.col("period") <= month_label(F.lit(as_of)))
    rows = cube.where(year.isin(as_of.year, as_of.year - 1) & in_time)
    now = year == as_of.year
    values = ["ref_date", "revenue", "households", "tickets"]
    pairs = rows.groupBy(keys).agg(
        *(F.max(F.when(now, F.col(v))).alias(f"{v}_cy") for v in values), *(F.max(F.when(~now, F.col(v))).alias(f"{v}_py") for v in values)
    )
    big = "decimal(38,0)"
    r1, r0 = ((F.coalesce(f"revenue_{y}", F.lit(0)) * 10000).cast(big) for y in ("cy", "py"))
    h1, h0, n1, n0 = (F.col(c).cast("decimal(18,0)") for c in ("households_cy", "households_py", "tickets_cy", "tickets_py"))
    known = (F.col("households_cy") > 0) & (F.col("households_py") > 0) & (F.col("tickets_cy") > 0) & (F.col("tickets_py") > 0)
    effects = {
        "households_effect": _cents((h1 - h0) * r0, h0),
        "frequency_effect": _cents((n1 * h0 - h1 * n0) * r0, h0 * n0),
        "basket_effect": _cents(r1 * n0 - n1 * r0, n0),
    }
    cy, py = (F.coalesce(f"revenue_{y}", F.lit(0)).cast("decimal(28,4)") for y in ("cy", "py"))
    return pairs.select(
        "period",
        F.coalesce("ref_date_cy", F.add_months("ref_date_py", 12)).alias("ref_date"),
        *keys[1:],
        cy.alias("revenue_cy"),
        py.alias("revenue_py"),
        (cy - py).cast("decimal(28,4)").alias("revenue_change"),
        *(F.when(known, effect).alias(name) for name, effect in effects.items()),
    )
