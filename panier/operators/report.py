"""Year-over-year report: the commercial equation, this year against last.

revenue = households × visit frequency × average basket. The cube's rows of
the two years are put side by side per period, geography and customer group,
then rounded totals, 14 ratios, spend per household and 23 relative changes
are computed in two narrow projections.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio, round_to_long
from ..functions.rules import CELL_MEASURES

PIVOT_KEYS = ["period", "channel", "region", "store", "customer"]
PIVOT_MEASURES = list(CELL_MEASURES) + ["households"]

# (name, numerator, denominator) of the 14 ratios.
RATIOS: list[tuple[str, str, str]] = [
    ("card_share", "revenue", "revenue_all"),
    ("own_share", "revenue_own", "revenue"),
    ("own_food_share", "revenue_food_own", "revenue_food"),
    ("units_per_ticket", "units", "tickets"),
    ("own_units_per_ticket", "units_own", "tickets"),
    ("food_units_per_ticket", "units_food", "tickets"),
    ("basket", "revenue", "tickets"),
    ("own_basket", "revenue_own", "tickets"),
    ("food_basket", "revenue_food", "tickets"),
    ("unit_price", "revenue", "units"),
    ("own_unit_price", "revenue_own", "units_own"),
    ("food_unit_price", "revenue_food", "units_food"),
    ("frequency", "tickets", "households"),
    ("deferred_reward_rate", "reward_deferred", "revenue"),
]

CHANGED_TOTALS = ["households", "tickets", "revenue", "revenue_own", "revenue_food", "units", "units_own", "units_food"]
CHANGES = [r[0] for r in RATIOS] + ["spend_per_household"] + CHANGED_TOTALS


def year_pivot(cube: DataFrame, as_of: date, compat: bool = False) -> DataFrame:
    """Both years side by side per period, geography and customer group.

    Rows dated in `as_of`'s year are current, those of the year before are
    prior; other years are dropped. With `compat=True` every earlier year
    counts as prior and duplicates merge by column-wise MAX, as the original
    report did.
    """
    year = F.year("ref_date")
    cy = year == as_of.year
    py = (year < as_of.year) if compat else (year == as_of.year - 1)
    rows = cube.where(cy | py)
    aggs = [
        F.max(F.when(cy, F.col("ref_date"))).alias("_ref_cy"),
        F.max(F.when(py, F.col("ref_date"))).alias("_ref_py"),
    ]
    for m in PIVOT_MEASURES:
        aggs.append(F.max(F.when(cy, F.col(m))).alias(f"{m}_cy"))
        aggs.append(F.max(F.when(py, F.col(m))).alias(f"{m}_py"))
    pivoted = rows.groupBy(*PIVOT_KEYS).agg(*aggs)
    return pivoted.withColumn("ref_date", F.coalesce("_ref_cy", "_ref_py")).drop("_ref_cy", "_ref_py")


def loyalty_kpis(pivoted: DataFrame) -> DataFrame:
    """Per year: whole-number totals, households and the 14 ratios, each on
    unrounded totals."""
    cols: list[Column] = [F.col(k) for k in ["period", "ref_date", "channel", "region", "store", "customer"]]
    for suffix in ("cy", "py"):
        for m in CELL_MEASURES:
            cols.append(round_to_long(F.col(f"{m}_{suffix}")).alias(f"{m}_{suffix}"))
        cols.append(F.coalesce(F.col(f"households_{suffix}"), F.lit(0)).cast("bigint").alias(f"households_{suffix}"))
        for name, num, den in RATIOS:
            cols.append(ratio(F.col(f"{num}_{suffix}"), F.col(f"{den}_{suffix}")).alias(f"{name}_{suffix}"))
    return pivoted.select(cols)


def commercial_equation(kpis: DataFrame) -> DataFrame:
    """Adds spend per household (rounded basket × rounded frequency) and the
    23 relative changes on rounded values, giving the 87-column report."""
    spend = {
        f"spend_per_household_{s}": F.round(F.col(f"basket_{s}") * F.col(f"frequency_{s}"), 2).cast("decimal(14,2)")
        for s in ("cy", "py")
    }
    with_spend = kpis.withColumns(spend)
    changes = {
        f"{c}_yoy": ratio(F.col(f"{c}_cy") - F.col(f"{c}_py"), F.col(f"{c}_py")) for c in CHANGES
    }
    out = with_spend.withColumns(changes)
    keys = ["period", "ref_date", "channel", "region", "store", "customer"]
    yearly = []
    for s in ("cy", "py"):
        yearly += [f"{m}_{s}" for m in CELL_MEASURES] + [f"households_{s}"]
        yearly += [f"{r[0]}_{s}" for r in RATIOS] + [f"spend_per_household_{s}"]
    return out.select(keys + yearly + [f"{c}_yoy" for c in CHANGES])


def report(cube: DataFrame, as_of: date, compat: bool = False) -> DataFrame:
    return commercial_equation(loyalty_kpis(year_pivot(cube, as_of, compat)))
