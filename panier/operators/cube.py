"""Sales cube: monthly cells over periods, geographic levels and customer axes.

Each cell is expanded into up to three periods (its month, year to date,
rolling year) and ten customer groups. Store-level groups are formed first;
channels, regions and the whole group are rolled up from them.

Additive measures are summed. Distinct households come either from the cells'
id sets (exact mode: ids are made distinct per group, level after level) or
from mergeable HLL sketches (sketch mode: one sketch per cell, unioned per
group, so no group ever reads ids again).
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_years, month_label
from ..functions.rules import ATTRIBUTE_COLUMNS, CELL_MEASURES, DEFAULT_RULES, Rules
from ..sources.sinks import stage
from .cells import customer_label_of

CUBE_KEYS = ["period", "ref_date", "channel", "region", "store", "customer"]

CUBE_COLUMNS = CUBE_KEYS + [
    "tickets_all",
    "revenue_all",
    "tickets",
    "households",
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


def period_buckets(as_of: date, rules: Rules = DEFAULT_RULES) -> Column:
    """Array of (period, ref_date) a cell month belongs to: its own month,
    and its year-to-date and rolling-year tag, current or prior year."""
    m = F.col("month")
    t = as_of
    y = date(t.year, 1, 1)
    y1 = add_years(y, -1)
    t1 = add_years(t, -1)
    t2 = add_years(t, -2)
    r12_prior_end = add_years(t - timedelta(days=1), -1)

    def bucket(label: str, ref) -> Column:
        return F.struct(F.lit(label).alias("period"), F.lit(ref).cast("date").alias("ref_date"))

    def between(lo: date, hi: date) -> Column:
        return m.between(F.lit(lo), F.lit(hi))

    own = F.struct(month_label(m, rules.month_prefix).alias("period"), m.alias("ref_date"))
    ytd = F.when(between(y, t), bucket(rules.period_ytd, y)).when(between(y1, t1), bucket(rules.period_ytd, y1))
    r12 = F.when(between(t1, t), bucket(rules.period_r12, y)).when(between(t2, r12_prior_end), bucket(rules.period_r12, y1))
    return F.array_compact(F.array(own, ytd, r12))


def geography_levels(rules: Rules = DEFAULT_RULES) -> Column:
    """Array of the four (channel, region, store) label triples of a cell as
    the original report labels them: a real NULL region or store looks like a
    subtotal. Each has the level it belongs to, so the two never merge."""
    ch = F.coalesce(F.col("channel"), F.lit(rules.unknown_value))
    all_ch, all_rg, all_st = F.lit(rules.all_channels), F.lit(rules.all_regions), F.lit(rules.all_stores)
    rg, st = F.coalesce(F.col("region"), all_rg), F.coalesce(F.col("store"), all_st)
    levels = [(all_ch, all_rg, all_st), (ch, all_rg, all_st), (ch, rg, all_st), (ch, rg, st)]
    return F.array(
        *(F.struct(a.alias("channel"), b.alias("region"), c.alias("store"), F.lit(k).alias("level")) for k, (a, b, c) in enumerate(levels))
    )


def customer_groups(rules: Rules = DEFAULT_RULES, compat: bool = False) -> Column:
    """Array of (axis, customer label) of a cell: everyone, then one per
    attribute (flags at 0 give no group)."""
    groups = [F.struct(F.lit("none").alias("axis"), F.lit(rules.all_customers).alias("label"))] + [
        F.struct(F.lit(a).alias("axis"), customer_label_of(a, F.col(a), rules, compat).alias("label"))
        for a in ATTRIBUTE_COLUMNS
    ]
    return F.filter(F.array(*groups), lambda g: g["label"].isNotNull())


def expand_groups(cells: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per cell and group it belongs to under the original labels; cells outside every
    period have only their month group. `_axis` names the customer axis, so
    groups of different axes never merge even when their labels agree."""
    with_period = cells.withColumn("_p", F.explode(period_buckets(as_of, rules)))
    with_geo = with_period.withColumn("_g", F.explode(geography_levels(rules)))
    with_cust = with_geo.withColumn("_c", F.explode(customer_groups(rules, compat=True)))
    return with_cust.select(
        F.col("_p.period").alias("period"),
        F.col("_p.ref_date").alias("ref_date"),
        F.col("_g.channel").alias("channel"),
        F.col("_g.region").alias("region"),
        F.col("_g.store").alias("store"),
        F.col("_c.label").alias("customer"),
        F.col("_c.axis").alias("_axis"),
        F.col("_g.level").alias("_level"),
        *[c for c in cells.columns if c not in ("month", "channel", "region", "store", *ATTRIBUTE_COLUMNS)],
    )


def _sums(measures) -> list[Column]:
    out = []
    for m in measures:
        if m in ("tickets_all", "tickets"):
            out.append(F.sum(m).cast("bigint").alias(m))
        else:
            out.append(F.sum(m).cast("decimal(28,4)").alias(m))
    return out


def expand_periods_and_customers(cells: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per cell, period and customer group, geography kept raw."""
    with_period = cells.withColumn("_p", F.explode(period_buckets(as_of, rules)))
    with_cust = with_period.withColumn("_c", F.explode(customer_groups(rules)))
    return with_cust.select(
        F.col("_p.period").alias("period"),
        F.col("_p.ref_date").alias("ref_date"),
        "channel",
        "region",
        "store",
        F.col("_c.label").alias("customer"),
        F.col("_c.axis").alias("_axis"),
        *[c for c in cells.columns if c not in ("month", "channel", "region", "store", *ATTRIBUTE_COLUMNS)],
    )


# Geography levels from the finest up: the raw columns kept at each level.
_LEVELS = [["channel", "region", "store"], ["channel", "region"], ["channel"], []]


def _label_geography(df: DataFrame, kept: list[str], rules: Rules) -> DataFrame:
    """Replaces raw geography by display labels: a real NULL is 'INCONNU', a
    column not grouped at this level shows its subtotal label."""
    subtotal = {"channel": rules.all_channels, "region": rules.all_regions, "store": rules.all_stores}
    return df.withColumns(
        {
            c: (F.coalesce(F.col(c), F.lit(rules.unknown_value)) if c in kept else F.lit(subtotal[c]))
            for c in ("channel", "region", "store")
        }
    )


def _rollup(base: DataFrame, aggs_of, name: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregates `base` at store level, then each coarser geography level
    from the level below, and returns all four levels labelled.

    `aggs_of(level_df)` gives the re-aggregations that merge the level
    below. With a `name`, the store level is staged so each coarser level
    reads it once; without, Spark reuses its shuffle.
    """
    fixed = ["period", "ref_date", "customer", "_axis"]
    level = base.groupBy(*fixed, *_LEVELS[0]).agg(*aggs_of(None))
    if name:
        level = stage(level, name)
    out = _label_geography(level, _LEVELS[0], rules)
    for kept in _LEVELS[1:]:
        level = level.groupBy(*fixed, *kept).agg(*aggs_of(level))
        out = out.unionByName(_label_geography(level, kept, rules), allowMissingColumns=True)
    return out


def _sum_aggs(measures):
    def aggs(_):
        return _sums(measures)

    return aggs


# Customer groups that one long holds, a bit each.
_WORD_BITS = 63


def _customer_bits(cells: DataFrame, rules: Rules, compat: bool) -> list[list[tuple[str, str, Column]]]:
    """The customer groups that occur in the cells, in words of bits: each
    with its axis, its label, and whether a cell belongs to it. There are as
    many as attribute values, a few dozen."""
    found = cells.select(F.explode(customer_groups(rules, compat)).alias("g")).select("g.axis", "g.label").distinct().collect()
    groups = []
    for axis, label in sorted({("none", rules.all_customers), *map(tuple, found)}):
        belongs = F.lit(True) if axis == "none" else F.coalesce(customer_label_of(axis, F.col(axis), rules, compat) == label, F.lit(False))
        groups.append((axis, label, belongs))
    return [groups[k : k + _WORD_BITS] for k in range(0, len(groups), _WORD_BITS)]


def _household_counts(cells: DataFrame, as_of: date, rules: Rules, compat: bool = False) -> DataFrame:
    """Distinct households per group.

    A household has one row per period and store, whose bits say to which
    customer groups it belonged. So its id is copied to its periods only, not
    to every customer group of each. Bits merge exactly: a coarser level joins
    those of the level below and never reads the cells again.
    """
    period = ["period", "ref_date"]
    words = _customer_bits(cells, rules, compat)
    names = [f"_bits{w}" for w in range(len(words))]
    bits = [
        reduce(Column.bitwiseOR, (F.when(belongs, F.lit(1 << k).cast("bigint")).otherwise(0) for k, (_, _, belongs) in enumerate(word))).alias(name)
        for name, word in zip(names, words, strict=True)
    ]
    periods = cells.select(*_LEVELS[0], "household_ids", *bits, F.explode(period_buckets(as_of, rules)).alias("_p"))
    seen, levels = periods.select("_p.*", *_LEVELS[0], *names, F.explode("household_ids").alias("_hh")), []
    for kept in _LEVELS:
        seen = seen.groupBy(*period, *kept, "_hh").agg(*(F.bit_or(n).alias(n) for n in names))
        if not levels:
            seen = stage(seen, "store-households")
        counts = [
            F.struct(F.lit(axis).alias("_axis"), F.lit(label).alias("customer"), F.sum(F.shiftright(name, k).bitwiseAND(F.lit(1))).alias("households"))
            for name, word in zip(names, words, strict=True)
            for k, (axis, label, _) in enumerate(word)
        ]
        counted = seen.groupBy(*period, *kept).agg(F.array(*counts).alias("_c")).select(*period, *kept, F.inline("_c"))
        levels.append(_label_geography(counted.where("households > 0"), kept, rules).withColumn("_level", F.lit(len(kept))))
    return reduce(DataFrame.unionByName, levels)


def sales_cube(cells: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exact cube: sums of the 13 measures and distinct households per group.

    Both are rolled up from store-level groups to coarser levels. Households
    are shuffled by (group, household) before they are counted, so no task
    holds all ids of a large group.
    """
    keys = CUBE_KEYS + ["_axis"]
    sums = _rollup(
        expand_periods_and_customers(cells.drop("household_ids"), as_of, rules), _sum_aggs(CELL_MEASURES), None, rules
    )
    out = sums.join(_household_counts(cells, as_of, rules), keys, "left").withColumn(
        "households", F.coalesce(F.col("households"), F.lit(0)).cast("bigint")
    )
    return out.select(CUBE_COLUMNS)


def household_sketch_cube(cells: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cube whose household counts are estimated by merging the cells' HLL
    sketches; every other column equals the exact cube.

    Store-level groups union the sketches of their cells; every coarser
    geography level unions the sketches of the level below, so a parent's
    estimate always comes from its children's sketches.
    """

    def aggs(_):
        sketch = F.hll_union_agg("household_sketch").alias("household_sketch")
        return _sums(CELL_MEASURES) + [sketch]

    rolled = _rollup(expand_periods_and_customers(cells, as_of, rules), aggs, "sketch-cube", rules)
    out = rolled.withColumn(
        "households_estimate", F.hll_sketch_estimate("household_sketch").cast("double")
    )
    cols = [("households_estimate" if c == "households" else c) for c in CUBE_COLUMNS]
    return out.select(cols)


def compat_cube(cells: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The cube as the original report computed it: each cell's measures are
    split evenly over its household ids and summed back, so cells without
    households vanish and the rest keep the rounding of the split; life stages
    and one rhythm fall into the everyone group, and real NULL regions and
    stores are labelled like subtotals, in rows of their own.

    The shares of a cell are equal, so a share times their number is their
    sum, and ids are copied only to be counted. `cells` are read several
    times."""
    null_labels = {"channel": rules.unknown_value, "region": rules.all_regions, "store": rules.all_stores}
    labelled = cells.where(F.size("household_ids") > 0).withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in null_labels.items()})
    n = F.size("household_ids")
    share = lambda m: (F.col(m).cast("decimal(28,4)") / n.cast("decimal(18,0)")).cast("decimal(27,14)")
    split = labelled.withColumns({m: share(m) * n.cast("decimal(10,0)") for m in CELL_MEASURES})
    keys = [*CUBE_KEYS, "_axis", "_level"]
    sums = expand_groups(split.drop("household_ids"), as_of, rules).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in CELL_MEASURES])
    return sums.join(_household_counts(labelled, as_of, rules, compat=True), keys).select(CUBE_COLUMNS)
