"""Customer views: the profile of each household, what joining a club changes,
and the households that stores share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_years, month_first
from ..functions.rules import DEFAULT_RULES, Rules
from ..sources.sinks import stage
from .analytics import card_sales, global_positions

# Entries of a store's household sketch: with k entries, the households of two
# stores are told within √(shared × either ÷ k), a fifth of the 2% promised.
SKETCH_LG_K = 16


def _main(sales: DataFrame, column: str) -> DataFrame:
    """Each household's value of `column` with the most revenue, ties going to
    the first in ascending order."""
    by_value = sales.groupBy("household_id", column).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    return by_value.groupBy("household_id").agg(F.min(F.struct((-F.col("revenue")).alias("least"), column))[column].alias(f"main_{column}"))


def household_profile(
    cards: DataFrame,
    facts: DataFrame,
    clubs: DataFrame,
    passes: DataFrame,
    app_months: DataFrame,
    subscriptions: DataFrame,
    segments: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row for each household with a card: its purchases of the last year,
    main channel and store, memberships and segments as of the given day.

    cards: as `card_households` returns them; facts: ticket facts, read three
    times, so pass a stored table; the others: as `club_members`,
    `pass_holders`, `app_active_months`, `subscription_periods` and
    `household_segment_months` return them. Households without purchases keep
    their row, with 0 tickets and revenue and no main store.
    """
    today, month = F.lit(as_of), F.lit(month_first(as_of))
    sales = card_sales(facts, rules).where(F.col("day") <= today)
    recent = sales.where(F.col("day") > F.lit(add_years(as_of, -1)))
    latest = F.max_by(F.struct("seg_style", "seg_lifestage", "seg_rhythm"), "month")
    held = passes.where(F.col("latest_date") <= today).select("card_key")
    parts = [
        sales.groupBy("household_id").agg(F.max("day").alias("last_day")),
        recent.groupBy("household_id").agg(F.count_distinct("ticket_id").alias("tickets"), F.sum("revenue").alias("revenue")),
        _main(recent, "channel"),
        _main(recent, "store_gln"),
        clubs.select("household_id", F.col("enrol_month").alias("club_since")),
        cards.join(held, "card_key", "left_semi").select("household_id", F.lit(1).alias("is_pass")).distinct(),
        app_months.where(F.col("month") <= today).groupBy("household_id").agg(F.max("month").alias("last_app_month")),
        subscriptions.where(month.between(F.col("start_date"), F.col("end_date"))).select("household_id", F.lit(1).alias("is_subscriber")).distinct(),
    ]
    profile = cards.groupBy("household_id").agg(F.count_distinct("card_key").alias("cards"))
    for part in parts:
        profile = profile.join(part, "household_id", "left")
    current = segments.where(F.col("month") <= today).groupBy(F.col("household_id").alias("number")).agg(latest.alias("segment"))
    profile = profile.join(current, F.col("household_id").cast("bigint") == F.col("number"), "left")
    return profile.select(
        "household_id",
        "cards",
        "last_day",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue"),
        "main_channel",
        "main_store_gln",
        "club_since",
        F.coalesce("is_pass", F.lit(0)).alias("is_pass"),
        "last_app_month",
        F.coalesce("is_subscriber", F.lit(0)).alias("is_subscriber"),
        *(F.coalesce(F.col("segment")[c], F.lit(rules.no_segment)).alias(c) for c in ("seg_style", "seg_lifestage", "seg_rhythm")),
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def club_uplift(facts: DataFrame, active: DataFrame, clubs: DataFrame, as_of: date, k: int = 6, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What joining a club changes: spending in the `k` months from enrolment
    on against the `k` months before, for the members of each enrolment month
    and for households that had not joined by the end of those months.

    Both are compared within five bands of equally many households, ordered by
    earlier spending. Members and others meet in the same band, so that a
    difference in habits from before doesn't count as uplift.
    """
    sales = card_sales(facts, rules).where(F.col("day") < F.lit(month_first(as_of))).join(active, "household_id", "left_semi")
    months = stage(
        sales.groupBy("household_id", _month_number(F.col("day")).alias("month")).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("revenue")),
        "household-months",
    )
    first, last = months.agg(F.min("month"), F.max("month")).first()
    starts = [] if first is None else range(first + k, last - k + 2)
    history = months.groupBy("household_id").agg(F.collect_list(F.struct("month", "revenue")).alias("history"))
    known = history.join(clubs.select("household_id", _month_number(F.col("enrol_month")).alias("enrolled")), "household_id", "left")
    start = F.col("start")
    spread = known.select("*", F.explode(F.array(*map(F.lit, starts)).cast("array<int>")).alias("start"))

    def spent(lo: Column, hi: Column) -> Column:
        within = F.filter("history", lambda x: (x["month"] >= lo) & (x["month"] < hi))
        return F.aggregate(within, F.lit(0).cast("decimal(28,4)"), lambda total, x: (total + x["revenue"]).cast("decimal(28,4)"))

    bought_before = F.exists("history", lambda x: (x["month"] >= start - k) & (x["month"] < start))
    joined = F.coalesce(F.col("enrolled") == start, F.lit(False))
    compared = spread.where(bought_before & (joined | F.col("enrolled").isNull() | (F.col("enrolled") >= start + k))).select(
        "start", "household_id", joined.alias("member"), spent(start - k, start).alias("before"), spent(start, start + k).alias("after")
    )
    placed = stage(global_positions(compared, [F.col("start"), F.col("before"), F.col("household_id")], "position"), "uplift")
    sizes = placed.groupBy("start").agg(F.count("*").alias("n"), F.min("position").alias("first"))
    band = (F.floor(5 * (F.col("position") - F.col("first")) / F.col("n")) + 1).cast("int")

    def total(column: str, member: Column) -> Column:
        return F.coalesce(F.sum(F.when(member, F.col(column))), F.lit(0)).cast("decimal(28,4)")

    member = F.col("member")
    bands = placed.join(sizes, "start").groupBy("start", band.alias("band")).agg(
        F.count_if(member).alias("members"),
        F.count_if(~member).alias("controls"),
        total("before", member).alias("members_before"),
        total("after", member).alias("members_after"),
        total("before", ~member).alias("controls_before"),
        total("after", ~member).alias("controls_after"),
    )

    def change(group: str) -> Column:
        return F.try_divide(F.col(f"{group}_after") - F.col(f"{group}_before"), F.col(group).cast("decimal(12,0)"))

    month = F.make_date(F.floor(start / 12).cast("int"), start % 12 + 1, F.lit(1))
    return bands.where("members > 0").select(
        month.alias("enrol_month"), *bands.columns[1:], F.round(change("members") - change("controls"), 2).cast("decimal(28,2)").alias("uplift")
    )


def store_household_overlap(facts: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """How many households every two stores share, as estimates from one theta
    sketch of at most 2^lg_k hashes for each store.

    Tickets are reduced to sketches before the shuffle, and pairs are formed
    from sketches alone. Their number depends on the stores, not on the sales.
    """
    known = facts.where(F.col("household_id").isNotNull() & F.col("store_gln").isNotNull())
    sketches = stage(known.groupBy(F.col("store_gln").alias("store")).agg(F.theta_sketch_agg("household_id", lg_k).alias("households")), "store-sketches")
    a, b = (sketches.select(F.col("store").alias(f"store_{s}"), F.col("households").alias(s)) for s in "ab")

    def estimate(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return a.join(b, F.col("store_a") < F.col("store_b")).select(
        "store_a",
        "store_b",
        estimate("a").alias("households_a"),
        estimate("b").alias("households_b"),
        estimate(F.theta_intersection("a", "b")).alias("shared_households"),
    )
