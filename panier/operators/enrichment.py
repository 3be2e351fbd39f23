"""Customer attributes of each ticket as they stood at the sale.

Every attribute is an existence test or a unique-key lookup, so no ticket is
ever repeated. Household attributes are computed once per distinct
(household, month) and joined back, so tickets go through two joins only.
Tickets without a household (or card) join on a spread key that matches
nothing: the anonymous share of sales is large and would otherwise pile into
the single task that receives the NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import spread_null_key
from ..functions.rules import DEFAULT_RULES, Rules
from .tickets import TICKET_COLUMNS

ENRICHED_COLUMNS = (
    TICKET_COLUMNS[:2]
    + ["month"]
    + TICKET_COLUMNS[2:]
    + [
        "is_club",
        "is_pass",
        "is_app",
        "is_subscriber",
        "seg_style",
        "seg_lifestage",
        "seg_rhythm",
        "seg_mix",
        "seg_mix_online",
    ]
)

ATTRIBUTE_OUTPUTS = [
    "is_club",
    "is_app",
    "is_subscriber",
    "seg_style",
    "seg_lifestage",
    "seg_rhythm",
    "seg_mix",
    "seg_mix_online",
]


def household_month_attributes(
    household_months: DataFrame,
    clubs: DataFrame,
    app_months: DataFrame,
    subscriptions: DataFrame,
    segments: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Club, app and subscriber flags and five segments for each distinct
    (household, month) of the tickets.

    Every attribute depends on the household and the month only, so it is
    computed once per pair rather than once per ticket; all right sides are
    unique per key or reduced to an existence flag, so no pair repeats.
    """
    hm = household_months
    club_side = clubs.select(F.col("household_id").alias("_chh"), F.col("enrol_month").alias("_enrol"))
    hm = hm.join(
        club_side, (F.col("household_id") == F.col("_chh")) & (F.col("_enrol") <= F.col("month")), "left"
    ).withColumn("is_club", F.col("_chh").isNotNull().cast("int")).drop("_chh", "_enrol")

    app_side = app_months.select(F.col("household_id").alias("_ahh"), F.col("month").alias("_amonth")).distinct()
    hm = hm.join(
        app_side, (F.col("household_id") == F.col("_ahh")) & (F.col("month") == F.col("_amonth")), "left"
    ).withColumn("is_app", F.col("_ahh").isNotNull().cast("int")).drop("_ahh", "_amonth")

    sub_side = subscriptions.where(F.col("household_id").isNotNull()).select(
        F.col("household_id").alias("_shh"), F.col("start_date").alias("_sstart"), F.col("end_date").alias("_send")
    )
    subscribed = (
        hm.select("household_id", "month")
        .join(
            sub_side,
            (F.col("household_id") == F.col("_shh"))
            & (F.col("_sstart") <= F.col("month"))
            & (F.col("month") <= F.col("_send")),
        )
        .select(F.col("household_id").alias("_subhh"), F.col("month").alias("_submonth"))
        .distinct()
    )
    hm = hm.join(
        subscribed, (F.col("household_id") == F.col("_subhh")) & (F.col("month") == F.col("_submonth")), "left"
    ).withColumn("is_subscriber", F.col("_subhh").isNotNull().cast("int")).drop("_subhh", "_submonth")

    seg_side = segments.select(
        F.col("household_id").alias("_ghh"),
        F.col("month").alias("_gmonth"),
        F.col("seg_style").alias("_style"),
        F.col("seg_lifestage").alias("_life"),
        F.col("seg_rhythm").alias("_rhythm"),
        F.col("seg_mix").alias("_mix"),
        F.col("seg_mix_online").alias("_mixo"),
    )
    hm = hm.join(
        seg_side,
        (F.col("household_id").cast("bigint") == F.col("_ghh")) & (F.col("month") == F.col("_gmonth")),
        "left",
    )
    none = F.lit(rules.no_segment)
    return hm.select(
        "household_id",
        "month",
        "is_club",
        "is_app",
        "is_subscriber",
        F.coalesce("_style", none).alias("seg_style"),
        F.coalesce("_life", none).alias("seg_lifestage"),
        F.coalesce("_rhythm", none).alias("seg_rhythm"),
        F.coalesce((F.col("_mix") == rules.mixer_label).cast("int"), F.lit(0)).alias("seg_mix"),
        F.coalesce((F.col("_mixo") == rules.mixer_label).cast("int"), F.lit(0)).alias("seg_mix_online"),
    )


def enrich_tickets(
    tickets: DataFrame,
    clubs: DataFrame,
    passes: DataFrame,
    app_months: DataFrame,
    subscriptions: DataFrame,
    segments: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Adds the month, four membership flags and five segments to tickets.

    `clubs` is club_members (household, enrol_month); `passes` is
    pass_holders (card, latest_date); `app_months` is app_active_months;
    `subscriptions` is subscription_periods; `segments` is
    household_segment_months. Tickets take two joins: the pass flag by card,
    and the household attributes by (household, month).
    """
    df = tickets.withColumn("month", F.trunc("day", "month"))

    pass_side = passes.select(F.col("card_key").alias("_pcard"), F.col("latest_date").alias("_pdate"))
    df = df.join(
        pass_side,
        (spread_null_key("card_key", "ticket_id") == F.col("_pcard")) & (F.col("_pdate") <= F.col("day")),
        "left",
    ).withColumn("is_pass", F.col("_pcard").isNotNull().cast("int")).drop("_pcard", "_pdate")

    pairs = df.where(F.col("household_id").isNotNull()).select("household_id", "month").distinct()
    attrs = household_month_attributes(pairs, clubs, app_months, subscriptions, segments, rules).select(
        F.col("household_id").alias("_hh"), F.col("month").alias("_hm"), *ATTRIBUTE_OUTPUTS
    )
    joined = df.join(
        attrs,
        (spread_null_key("household_id", "ticket_id") == F.col("_hh")) & (F.col("month") == F.col("_hm")),
        "left",
    )
    none = F.lit(rules.no_segment)
    defaults = {
        "is_club": F.lit(0),
        "is_app": F.lit(0),
        "is_subscriber": F.lit(0),
        "seg_style": none,
        "seg_lifestage": none,
        "seg_rhythm": none,
        "seg_mix": F.lit(0),
        "seg_mix_online": F.lit(0),
    }
    return joined.withColumns({c: F.coalesce(F.col(c), d) for c, d in defaults.items()}).select(ENRICHED_COLUMNS)
