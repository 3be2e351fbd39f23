"""Monthly cells: enriched tickets aggregated by month, geography and customer attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_years, in_ranges, month_first
from ..functions.rules import ATTRIBUTE_COLUMNS, DEFAULT_RULES, Rules

CELL_KEYS = ["month", "channel", "store", "region", *ATTRIBUTE_COLUMNS]

CARD_MEASURES = [
    "revenue",
    "revenue_own",
    "revenue_food",
    "revenue_food_own",
    "units",
    "units_own",
    "units_food",
    "units_food_own",
    "reward_now",
    "reward_deferred",
]

CELL_COLUMNS = CELL_KEYS + ["tickets_all", "revenue_all", "household_ids", "tickets"] + CARD_MEASURES


def default_ranges(as_of: date) -> list[tuple[date, date]]:
    """From the first day of the month two years before `as_of` to `as_of`."""
    return [(month_first(add_years(as_of, -2)), as_of)]


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)")


def monthly_cells(
    enriched: DataFrame,
    as_of: date,
    ranges: list[tuple[date, date]] | None = None,
    households: str = "ids",
    compat: bool = False,
    rules: Rules = DEFAULT_RULES,
    sketch_lg_k: int | None = None,
) -> DataFrame:
    """Per cell: tickets and revenue of all shoppers, the card holders'
    tickets and ten measures, and the cell's households.

    `households` is "ids" for the sorted distinct household numbers,
    "sketch" for a mergeable HLL sketch of them (`household_sketch`), or
    "both". With `compat=True`, own-brand food units repeat the food units,
    as the original report did.
    """
    ranges = ranges or default_ranges(as_of)
    rows = enriched.where(in_ranges("day", ranges) & (F.col("channel") != rules.channel_other))
    carded = F.col("household_id").isNotNull()
    hh_num = F.col("household_id").cast("bigint")
    aggs = [
        F.count_distinct("ticket_id").alias("tickets_all"),
        _zero_sum(F.col("revenue")).alias("revenue_all"),
        F.count_distinct(F.when(carded, F.col("ticket_id"))).alias("tickets"),
    ]
    for m in CARD_MEASURES:
        source = "units_food" if (compat and m == "units_food_own") else m
        aggs.append(_zero_sum(F.when(carded, F.col(source))).alias(m))
    if households in ("ids", "both"):
        aggs.append(F.sort_array(F.collect_set(hh_num)).alias("household_ids"))
    if households in ("sketch", "both"):
        aggs.append(F.hll_sketch_agg(hh_num, sketch_lg_k or rules.sketch_lg_k).alias("household_sketch"))
    cells = rows.groupBy(*CELL_KEYS).agg(*aggs)
    cols = [c for c in CELL_COLUMNS if c != "household_ids" or households in ("ids", "both")]
    if households in ("sketch", "both"):
        cols.append("household_sketch")
    return cells.select(cols)


def customer_label_of(axis: str, value: Column, rules: Rules = DEFAULT_RULES, compat: bool = False) -> Column:
    """The report's name for one attribute value; NULL for a flag at 0."""
    flags = dict(rules.flag_labels)
    if axis in flags:
        return F.when(value == 1, F.lit(flags[axis]))
    mixes = {a: (yes, no) for a, yes, no in rules.mix_labels}
    if axis in mixes:
        yes, no = mixes[axis]
        return F.when(value == 1, F.lit(yes)).when(value == 0, F.lit(no))
    if axis == "seg_style":
        renamed = value
        for old, new in rules.style_label_renames:
            renamed = F.when(value == old, F.lit(new)).otherwise(renamed)
        return F.concat(F.lit(rules.style_label_prefix), renamed)
    if axis == "seg_lifestage":
        if compat:
            # The original matched labels written without their number prefix,
            # so only "no life stage" found its label.
            none = F.lit(rules.no_segment)
            return F.when(value == none, F.concat(F.lit(rules.lifestage_label_prefix), none)).otherwise(rules.all_customers)
        return F.concat(F.lit(rules.lifestage_label_prefix), F.regexp_replace(value, r"^[0-9]\. ", ""))
    if axis == "seg_rhythm":
        label = F.concat(F.lit(rules.rhythm_label_prefix), value)
        if compat:
            return F.when(value == "Mensuels", F.lit(rules.all_customers)).otherwise(label)
        return label
    raise ValueError(f"unknown attribute {axis}")


def customer_label(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(axis, value, customer) for each attribute value present in the cells,
    plus ('none', NULL, 'TOUS'); a flag value 0 has no row."""
    pairs = cells.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("axis"),
                        F.col(a).cast("string").alias("value"),
                        customer_label_of(a, F.col(a), rules).alias("customer"),
                    )
                    for a in ATTRIBUTE_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.*")
    pairs = pairs.where(F.col("customer").isNotNull()).distinct()
    none = cells.sparkSession.createDataFrame([("none", None, rules.all_customers)], "axis string, value string, customer string")
    return pairs.unionByName(none)
