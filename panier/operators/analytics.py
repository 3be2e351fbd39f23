"""Sales analyses over ticket facts, core sale lines and enriched tickets.

Every analysis is one or two grouped aggregations; distinct counts use
Spark's distinct aggregation, which first shuffles on (group, id) so a large
group's ids are spread over many tasks before they are counted.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_years, month_first
from ..functions.numeric import ratio, round_to_long
from ..functions.rules import DEFAULT_RULES, Rules
from ..sources.sinks import stage


def _zero(c: Column, dtype: str = "decimal(28,4)") -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype)).cast(dtype)


def _share(a: Column | str, b: Column | str, places: int = 4, precision: int = 10) -> Column:
    return ratio(a, b, places, precision, zero_when_undefined=False)


def card_sales(facts: DataFrame, rules: Rules = DEFAULT_RULES, drop_other: bool = True) -> DataFrame:
    """Facts with a household, optionally without the residual channel."""
    out = facts.where(F.col("household_id").isNotNull())
    if drop_other:
        out = out.where(F.col("channel") != rules.channel_other)
    return out


def monthly_region_kpis(facts: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month of this year and region: card-holder revenue, tickets,
    households, frequency and basket, against the same month last year."""
    first = date(as_of.year, 1, 1)
    last = month_first(as_of)
    rows = card_sales(facts, rules).withColumn("_m", F.trunc("day", "month"))
    cy = F.col("_m").between(F.lit(first), F.lit(last))
    py = F.col("_m").between(F.lit(add_years(first, -1)), F.lit(add_years(last, -1)))
    tagged = rows.where(cy | py).withColumns(
        {"_cy": cy, "month": F.when(cy, F.col("_m")).otherwise(F.add_months("_m", 12))}
    )

    def when_year(is_cy: bool, c: str) -> Column:
        cond = F.col("_cy") if is_cy else ~F.col("_cy")
        return F.when(cond, F.col(c))

    agg = tagged.groupBy("month", "region").agg(
        F.sum(when_year(True, "revenue")).alias("_rev_cy"),
        F.sum(when_year(False, "revenue")).alias("_rev_py"),
        F.count_distinct(when_year(True, "ticket_id")).alias("tickets_cy"),
        F.count_distinct(when_year(False, "ticket_id")).alias("tickets_py"),
        F.count_distinct(when_year(True, "household_id")).alias("households_cy"),
        F.count_distinct(when_year(False, "household_id")).alias("households_py"),
    )
    out = agg.withColumns(
        {
            "revenue_cy": round_to_long("_rev_cy"),
            "revenue_py": round_to_long("_rev_py"),
            "frequency_cy": ratio("tickets_cy", "households_cy"),
            "frequency_py": ratio("tickets_py", "households_py"),
            "basket_cy": ratio("_rev_cy", "tickets_cy", precision=12),
            "basket_py": ratio("_rev_py", "tickets_py", precision=12),
        }
    )
    out = out.withColumns(
        {
            f"{m}_yoy": ratio(F.col(f"{m}_cy") - F.col(f"{m}_py"), F.col(f"{m}_py"))
            for m in ("revenue", "households", "frequency", "basket")
        }
    )
    return out.select(
        "month",
        "region",
        "revenue_cy",
        "revenue_py",
        "tickets_cy",
        "tickets_py",
        "households_cy",
        "households_py",
        "frequency_cy",
        "frequency_py",
        "basket_cy",
        "basket_py",
        "revenue_yoy",
        "households_yoy",
        "frequency_yoy",
        "basket_yoy",
    )


def store_revenue_rollup(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly revenue and tickets at four levels: group, channel, region
    within channel, store within region. Each level's rows first become
    tickets, so that these are counted without copying rows again."""
    ch = F.coalesce("channel", F.lit(rules.unknown_value))
    rg = F.coalesce("region", F.lit(rules.unknown_value))
    st = F.coalesce("store", F.lit(rules.unknown_value))
    all_ch, all_rg, all_st = F.lit(rules.all_channels), F.lit(rules.all_regions), F.lit(rules.all_stores)

    def level(n: int, a: Column, b: Column, c: Column) -> Column:
        return F.struct(F.lit(n).alias("level"), a.alias("channel"), b.alias("region"), c.alias("store"))

    levels = F.array(level(0, all_ch, all_rg, all_st), level(1, ch, all_rg, all_st), level(2, ch, rg, all_st), level(3, ch, rg, st))
    rows = facts.select(
        F.trunc("day", "month").alias("month"),
        "ticket_id",
        "household_id",
        "revenue",
        F.explode(levels).alias("_l"),
    )
    carded = F.col("household_id").isNotNull()
    keys = ["month", "level", "channel", "region", "store"]
    tickets = rows.select("*", "_l.*").groupBy(*keys, "ticket_id").agg(
        F.sum("revenue").alias("revenue"), F.max(carded).alias("carded"), F.sum(F.when(carded, F.col("revenue"))).alias("card_revenue")
    )
    return tickets.groupBy(*keys).agg(
        F.count("ticket_id").alias("tickets_all"),
        _zero(F.col("revenue")).alias("revenue_all"),
        F.count(F.when(F.col("carded"), F.col("ticket_id"))).alias("card_tickets"),
        _zero(F.col("card_revenue")).alias("card_revenue"),
    )


def household_monthly_spend(facts: DataFrame) -> DataFrame:
    """Per household and month: tickets, revenue, units, stores, channels and
    the first and last shopping day."""
    return (
        facts.where(F.col("household_id").isNotNull())
        .groupBy("household_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            _zero(F.col("revenue")).alias("revenue"),
            _zero(F.col("units")).alias("units"),
            F.count_distinct("store_gln").alias("stores"),
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def visit_frequency_distribution(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Households per calendar year by their number of visits, with revenue."""
    per_household = card_sales(facts, rules).groupBy(F.year("day").alias("year"), "household_id").agg(
        F.count_distinct("ticket_id").alias("visits"), F.sum("revenue").alias("_rev")
    )
    return per_household.groupBy("year", "visits").agg(
        F.count(F.lit(1)).alias("households"), F.sum("_rev").cast("decimal(28,4)").alias("revenue")
    )


def top_growth_stores(facts: DataFrame, as_of: date, k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per channel, the k stores whose year-to-date revenue grew most."""
    y = date(as_of.year, 1, 1)
    rows = facts.where(F.col("channel") != rules.channel_other)
    cy = F.col("day").between(F.lit(y), F.lit(as_of))
    py = F.col("day").between(F.lit(add_years(y, -1)), F.lit(add_years(as_of, -1)))
    per_store = rows.where(cy | py).groupBy("channel", "store", "region").agg(
        F.sum(F.when(cy, F.col("revenue"))).cast("decimal(28,4)").alias("revenue_cy"),
        F.sum(F.when(py, F.col("revenue"))).cast("decimal(28,4)").alias("revenue_py"),
    ).where(F.col("revenue_py") > 0)
    growth = F.round(
        F.try_divide(
            (F.coalesce("revenue_cy", F.lit(0)) - F.col("revenue_py")).cast("decimal(28,4)"),
            F.col("revenue_py"),
        ),
        4,
    ).cast("decimal(20,4)")
    scored = per_store.withColumn("growth", growth)
    w = Window.partitionBy("channel").orderBy(
        F.col("growth").desc(),
        F.col("revenue_cy").desc_nulls_last(),
        F.col("store").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    )
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("channel", "rank", "store", "region", "revenue_cy", "revenue_py", "growth")


def own_brand_share_by_department(lines: DataFrame) -> DataFrame:
    """Own-brand and food shares of core line revenue per department and month."""
    amount = F.col("amount")
    own, food = F.col("is_own"), F.col("is_food")
    agg = lines.groupBy(F.trunc("day", "month").alias("month"), "department").agg(
        _zero(amount).alias("revenue"),
        _zero(F.when(own, amount)).alias("own_revenue"),
        _zero(F.when(food, amount)).alias("food_revenue"),
        _zero(F.when(own & food, amount)).alias("own_food_revenue"),
    )
    return agg.withColumns(
        {
            "own_share": _share("own_revenue", "revenue"),
            "own_food_share": _share("own_food_revenue", "food_revenue"),
        }
    )


def returns_by_store_month(lines: DataFrame) -> DataFrame:
    """Returned lines, refunded amount and return rate per store and month."""
    amount = F.col("amount")
    agg = lines.groupBy(F.trunc("day", "month").alias("month"), "channel", "store", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(amount < 0).alias("return_lines"),
        _zero(F.when(amount < 0, amount)).alias("return_amount"),
        _zero(amount).alias("revenue"),
    )
    return agg.withColumn(
        "return_rate", _share(-F.col("return_amount"), F.col("revenue") - F.col("return_amount"))
    )


def reward_rate_by_channel(facts: DataFrame) -> DataFrame:
    """Immediate and deferred rewards and their rates per channel and month."""
    carded = F.col("household_id").isNotNull()
    agg = facts.groupBy(F.trunc("day", "month").alias("month"), "channel").agg(
        _zero(F.col("revenue")).alias("revenue"),
        _zero(F.col("reward_now")).alias("reward_now"),
        _zero(F.col("reward_deferred")).alias("reward_deferred"),
        _zero(F.when(carded, F.col("revenue"))).alias("card_revenue"),
        _zero(F.when(carded, F.col("reward_deferred"))).alias("card_reward_deferred"),
    )
    return agg.withColumns(
        {
            "immediate_rate": _share("reward_now", "revenue"),
            "deferred_rate": _share("card_reward_deferred", "card_revenue"),
        }
    )


def multi_store_households(facts: DataFrame) -> DataFrame:
    """Per region and month, households shopping in two or more stores."""
    per_household = (
        facts.where(F.col("household_id").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), "region", "household_id")
        .agg(F.count_distinct("store_gln").alias("_stores"))
    )
    agg = per_household.groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("households"), F.count_if(F.col("_stores") >= 2).alias("multi_store")
    )
    return agg.withColumn("share", ratio("multi_store", "households", 4, 10))


def club_cohort_revenue(facts: DataFrame, clubs: DataFrame) -> DataFrame:
    """Club members by enrolment month: households, tickets and revenue for
    each month since they joined."""
    cohorts = clubs.select(F.col("household_id").alias("_hh"), "enrol_month")
    sizes = cohorts.groupBy("enrol_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    rows = facts.where(F.col("household_id").isNotNull()).withColumn("_m", F.trunc("day", "month"))
    joined = rows.join(cohorts, (F.col("household_id") == F.col("_hh")) & (F.col("_m") >= F.col("enrol_month")))
    agg = joined.groupBy(
        "enrol_month", F.months_between("_m", "enrol_month").cast("int").alias("months_since")
    ).agg(
        F.count_distinct("household_id").alias("households"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    )
    return agg.join(sizes, "enrol_month").select(
        "enrol_month", "months_since", "cohort_size", "households", "tickets", "revenue"
    )


def subscriber_spend_comparison(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly spend and frequency per household, subscribers against others."""
    agg = card_sales(enriched, rules).groupBy("month", "is_subscriber").agg(
        F.count_distinct("household_id").alias("households"),
        F.count_distinct("ticket_id").alias("tickets"),
        _zero(F.col("revenue")).alias("revenue"),
    )
    return agg.withColumns(
        {
            "spend": ratio("revenue", "households", 2, 14, zero_when_undefined=False),
            "frequency": ratio("tickets", "households", 2, 10, zero_when_undefined=False),
        }
    )


def household_churn(facts: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Households that shopped in the previous rolling year and not since."""
    prior_lo = add_years(as_of, -2) + timedelta(days=1)
    prior_hi = add_years(as_of, -1)
    rows = card_sales(facts, rules).where(F.col("day").between(F.lit(prior_lo), F.lit(as_of)))
    prior = F.col("day") <= F.lit(prior_hi)
    agg = rows.groupBy("household_id").agg(
        F.count_if(~prior).alias("_current"),
        F.max(F.when(prior, F.col("day"))).alias("last_day"),
        F.count_distinct(F.when(prior, F.col("ticket_id"))).alias("prior_tickets"),
        _zero(F.when(prior, F.col("revenue"))).alias("prior_revenue"),
    )
    return agg.where((F.col("_current") == 0) & F.col("last_day").isNotNull()).select(
        "household_id", "last_day", "prior_tickets", "prior_revenue"
    )


def household_first_visit(facts: DataFrame) -> DataFrame:
    """Each household's first ticket (day, then ticket, store and region with
    NULLs last) and its total ticket count, in one aggregation: the first row
    is the least of an ordering struct, which Spark merges map-side."""
    first = F.min(
        F.struct(
            F.col("day"),
            F.col("ticket_id"),
            F.col("store").isNull().alias("_sn"),
            F.col("store"),
            F.col("region").isNull().alias("_rn"),
            F.col("region"),
            F.col("channel"),
        )
    )
    agg = facts.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        first.alias("_f"), F.count_distinct("ticket_id").alias("tickets")
    )
    return agg.select(
        "household_id",
        F.col("_f.day").alias("first_day"),
        F.col("_f.ticket_id").alias("first_ticket"),
        F.col("_f.store").alias("first_store"),
        F.col("_f.region").alias("first_region"),
        F.col("_f.channel").alias("first_channel"),
        "tickets",
    )


def global_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds the 1-based position of each row in a total order, without
    moving all rows to one task.

    Rows are range-partitioned and sorted on the order, staged so the layout
    is fixed, then numbered within each partition; per-partition counts (one
    row per partition) give each partition's offset.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ided = stage(sorted_rows.withColumn("_id", F.monotonically_increasing_id()), f"positions-{name}")
    pid = F.shiftright(F.col("_id"), 33)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    with_pid = ided.withColumns({"_pid": pid, "_local": local})
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    return (
        with_pid.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_id", "_pid", "_local", "_offset")
    )


def rfm_scores(facts: DataFrame, as_of: date) -> DataFrame:
    """Recency, frequency and spend scores from 1 to 5 for households active
    in the last year: with p the position from worst to best among n
    households (ties by household), the score is 1 + floor(5 (p − 1) / n)."""
    lo = add_years(as_of, -1) + timedelta(days=1)
    per_household = (
        facts.where(F.col("household_id").isNotNull() & F.col("day").between(F.lit(lo), F.lit(as_of)))
        .groupBy("household_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("day")).cast("int").alias("recency_days"),
            F.count_distinct("ticket_id").alias("frequency"),
            _zero(F.col("revenue")).alias("monetary"),
        )
    )
    staged = stage(per_household, "rfm")
    total = staged.count()
    hh = F.col("household_id").asc()
    out = global_positions(staged, [F.col("recency_days").desc(), hh], "_pr")
    out = global_positions(out, [F.col("frequency").asc(), hh], "_pf")
    out = global_positions(out, [F.col("monetary").asc(), hh], "_pm")

    def score(p: str) -> Column:
        return (F.floor(F.lit(5) * (F.col(p) - 1) / F.lit(max(total, 1))) + 1).cast("int")

    return out.select(
        "household_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_pr").alias("r_score"),
        score("_pf").alias("f_score"),
        score("_pm").alias("m_score"),
    )


def app_user_revenue_share(enriched: DataFrame) -> DataFrame:
    """Share of card-holder revenue and households from app-active households."""
    app = F.col("is_app") == 1
    agg = enriched.where(F.col("household_id").isNotNull()).groupBy("month", "channel").agg(
        F.count_distinct("household_id").alias("households"),
        F.count_distinct(F.when(app, F.col("household_id"))).alias("app_households"),
        _zero(F.col("revenue")).alias("revenue"),
        _zero(F.when(app, F.col("revenue"))).alias("app_revenue"),
    )
    return agg.withColumns(
        {
            "revenue_share": _share("app_revenue", "revenue"),
            "household_share": _share("app_households", "households"),
        }
    )


def program_overlap_monthly(enriched: DataFrame) -> DataFrame:
    """Shopping households per month by club, app and subscription combination."""
    return (
        enriched.where(F.col("household_id").isNotNull())
        .groupBy("month", "is_club", "is_app", "is_subscriber")
        .agg(F.count_distinct("household_id").alias("households"), _zero(F.col("revenue")).alias("revenue"))
    )


def approx_households_by_store_month(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct households (HLL sketch) and exact tickets per
    store and month."""
    return (
        facts.where(F.col("household_id").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), "channel", "store", "region")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("household_id", lg_k)).cast("double").alias("households_estimate"),
            F.count_distinct("ticket_id").alias("tickets"),
        )
    )


def basket_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket value per channel
    and month; the rank error is at most n / accuracy."""
    tickets = (
        facts.where(F.col("revenue").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), "channel", "ticket_id")
        .agg(F.max("revenue").alias("revenue"))
    )
    agg = tickets.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "month",
        "channel",
        "tickets",
        *[F.col("_q")[i].cast("decimal(18,4)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def top_barcodes(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most sold barcodes per month by line count.

    Counts are exact; the top-k window keeps at most k rows per month in
    each task before the final shuffle.
    """
    counts = (
        lines.where(F.col("barcode").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), "barcode")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
    )
    w = Window.partitionBy("month").orderBy(F.col("lines_estimate").desc(), F.col("barcode").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", "rank", "barcode", "lines_estimate"
    )
