"""Household dimensions: card links, subscriptions, app use, clubs and passes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months, add_years, month_first, previous_month_end
from ..functions.joins import spread_null_key
from ..functions.rules import DEFAULT_RULES, Rules


def card_households(card_holders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct card → account → household links of valid accounts (test
    flag false) whose household link comes from the store source."""
    return (
        card_holders.where(
            (F.col("loyaltyAccountTestFlag") == F.lit(False))
            & (F.col("recordSource") == rules.household_link_source)
            & F.col("loyaltyAccountKey").isNotNull()
            & F.col("individualKey").isNotNull()
            & F.col("householdKey").isNotNull()
        )
        .select(
            F.col("loyaltyCardKey").alias("card_key"),
            F.col("loyaltyAccountKey").alias("account_key"),
            F.col("householdKey").alias("household_id"),
        )
        .distinct()
    )


def card_household_conflicts(card_hh: DataFrame) -> DataFrame:
    """Valid cards linked to two or more households."""
    return (
        card_hh.groupBy("card_key")
        .agg(
            F.count_distinct("household_id").alias("households"),
            F.sort_array(F.collect_set("household_id")).alias("household_ids"),
            F.count_distinct("account_key").alias("accounts"),
        )
        .where(F.col("households") >= 2)
    )


def subscription_periods(
    subscriptions: DataFrame,
    card_hh: DataFrame,
    as_of: date,
    cutoff: date | Column | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct (household, start, end) of active paid-membership
    subscriptions begun between the month start 25 months back and the
    cutoff; a subscription whose account has no household keeps a NULL one.

    cutoff: a date, by default the end of the month before `as_of`, or a value
    that the plan itself reads from a one-row table: `table.scalar()`."""
    if cutoff is None:
        cutoff = previous_month_end(as_of)
    since = add_months(month_first(as_of), -rules.subscription_lookback_months)
    start = F.to_date("individualSubscriptionStartDatetime")
    subs = subscriptions.where(
        F.col("individualSubscriptionTypeCode").startswith(rules.subscription_prefix)
        & (F.col("individualSubscriptionActiveFlag") == F.lit(True))
        & start.between(F.lit(since), F.lit(cutoff))
    ).select(
        F.col("individualSubscriptionChannelValue").alias("_account"),
        start.alias("start_date"),
        F.to_date("individualSubscriptionEndDatetime").alias("end_date"),
    )
    accounts = card_hh.select(F.col("account_key").alias("_acc"), "household_id").distinct()
    joined = subs.join(accounts, F.col("_account") == F.col("_acc"), "left")
    return joined.select("household_id", "start_date", "end_date").distinct()


def _default_online_cards(card_links: DataFrame, rules: Rules) -> DataFrame:
    return card_links.where(
        (F.col("recordSource") == rules.online_link_source) & (F.col("defaultFlag") == F.lit(True))
    ).select(F.col("individualKey").alias("_person"), F.col("loyaltyCardKey").alias("card_key"))


def app_identity(card_links: DataFrame, card_holders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Online persons resolved to households through their default card."""
    persons = (
        card_links.where(F.col("recordSource") == rules.online_link_source)
        .select(F.col("individualKey").alias("individual_key"))
        .distinct()
    )
    cards = _default_online_cards(card_links, rules).distinct()
    with_card = persons.join(cards, F.col("individual_key") == F.col("_person"), "left").drop("_person")
    holders = card_holders.select(
        F.col("loyaltyCardKey").alias("_card"),
        F.col("householdKey").alias("household_id"),
        F.col("loyaltyAccountTestFlag").alias("test_flag"),
    )
    resolved = with_card.join(holders, spread_null_key("card_key", "individual_key") == F.col("_card"), "left")
    return resolved.select("individual_key", "card_key", "household_id", "test_flag").distinct()


def _identified_user_households(app_users: DataFrame, card_links: DataFrame, card_holders: DataFrame, rules: Rules) -> DataFrame:
    """(appUserKey, household) reachable from identified app users through
    their person's default online card and every register row of the card."""
    users = (
        app_users.where((F.col("appUserStatus") == rules.app_identified_status) & F.col("individualKey").isNotNull())
        .select(F.col("appUserKey").alias("_user"), F.col("individualKey").alias("_ind"))
        .distinct()
    )
    cards = _default_online_cards(card_links, rules).distinct()
    holders = (
        card_holders.where(F.col("householdKey").isNotNull())
        .select(F.col("loyaltyCardKey").alias("_hcard"), F.col("householdKey").alias("household_id"))
        .distinct()
    )
    return (
        users.join(cards, F.col("_ind") == F.col("_person"))
        .join(holders, F.col("card_key") == F.col("_hcard"))
        .select("_user", "household_id")
        .distinct()
    )


def app_active_months(
    app_activity: DataFrame,
    app_users: DataFrame,
    card_links: DataFrame,
    card_holders: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """(household, month) where an identified app user of the household
    opened the app, over the two years ending last month.

    Daily activity is reduced to user-months before any join, so the join
    sizes follow the number of users, not of days.
    """
    end = previous_month_end(as_of)
    begin = add_years(end, -2)
    user_months = (
        app_activity.where(
            (F.col("appUserStatus") == rules.app_identified_status) & F.col("date").between(F.lit(begin), F.lit(end))
        )
        .groupBy(F.col("appUserKey").alias("_u"), F.trunc("date", "month").alias("month"))
        .agg(F.max("openAppFlag").alias("_open"))
        .where(F.col("_open") == 1)
    )
    reach = _identified_user_households(app_users, card_links, card_holders, rules)
    return user_months.join(reach, F.col("_u") == F.col("_user")).select("household_id", "month").distinct()


def app_usage_monthly(
    app_activity: DataFrame,
    app_users: DataFrame,
    card_links: DataFrame,
    card_holders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Per month: identified users who opened the app, their opening days and
    the loyalty households they reach. A month in which none opened it has
    zeros."""
    identified = app_activity.where(F.col("appUserStatus") == rules.app_identified_status).withColumn(
        "month", F.trunc("date", "month")
    )
    user_months = identified.groupBy("month", F.col("appUserKey").alias("_u")).agg(
        F.max("openAppFlag").alias("_open"),
        F.count_if(F.col("openAppFlag") == 1).alias("_open_rows"),
    )
    users = user_months.groupBy("month").agg(
        F.count_if(F.col("_open") == 1).alias("active_users"),
        F.sum("_open_rows").cast("bigint").alias("day_rows"),
    )
    reach = _identified_user_households(app_users, card_links, card_holders, rules)
    households = (
        user_months.where(F.col("_open") == 1)
        .join(reach, F.col("_u") == F.col("_user"))
        .groupBy("month")
        .agg(F.count_distinct("household_id").alias("households"))
    )
    return users.join(households, "month", "left").select(
        "month", "active_users", "day_rows", F.coalesce("households", F.lit(0)).cast("bigint").alias("households")
    )


def active_households(receipts: DataFrame, card_hh: DataFrame, as_of: date) -> DataFrame:
    """Households with a carded sale in the twelve full months before
    `as_of`'s month; every received version of a receipt counts."""
    end = previous_month_end(as_of)
    begin = add_years(end, -1) + timedelta(days=1)
    cards = (
        receipts.where(
            (F.col("cardFlag") != "0")
            & (F.col("trxSalesFlag") == "1")
            & F.col("creationDate").between(F.lit(begin), F.lit(end))
            & F.col("loyaltyCardKey").isNotNull()
        )
        .select(F.col("loyaltyCardKey").alias("_card"))
        .distinct()
    )
    return card_hh.join(cards, F.col("card_key") == F.col("_card"), "left_semi").select("household_id").distinct()


def club_members(
    account_clubs: DataFrame,
    card_hh: DataFrame,
    active: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """First enrolment month of each recently active household holding a
    live membership of a club that is not excluded."""
    end = previous_month_end(as_of)
    deletion = F.col("deletionDatetime")
    created = F.to_date("creationDatetime")
    live = account_clubs.where(
        (deletion.isNull() | (F.to_date(deletion) == F.lit(rules.open_end_date)))
        & ~F.col("clubName").isin(list(rules.club_excluded))
        & created.between(F.lit(rules.club_since), F.lit(end))
    ).select(F.col("loyaltyCardKey").alias("_card"), created.alias("_created"))
    members = live.join(card_hh, F.col("_card") == F.col("card_key")).select("household_id", "_created")
    members = members.join(active.select(F.col("household_id").alias("_hh")), F.col("household_id") == F.col("_hh"), "left_semi")
    return members.groupBy("household_id").agg(F.trunc(F.min("_created"), "month").alias("enrol_month"))


def club_membership_counts(
    account_clubs: DataFrame,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Live memberships and member cards per club at each month end.

    A row is live at month end e when it was created on or before e and is
    not deleted, deleted on the open-end sentinel, or deleted after e. Each
    row is expanded to the month ends of its life inside the window (at most
    the window's month count), then counted per club and month end.
    """
    lo, hi = month_first(first_month), month_first(last_month)
    created = F.to_date("creationDatetime")
    deleted = F.to_date("deletionDatetime")
    rows = account_clubs.select(
        "loyaltyCardKey",
        F.col("clubName").alias("club"),
        created.alias("_created"),
        deleted.alias("_deleted"),
        F.greatest(F.trunc(created, "month"), F.lit(lo)).alias("_from"),
        F.when(deleted.isNull(), F.lit(hi)).otherwise(F.least(F.lit(hi), F.trunc(deleted, "month"))).alias("_to"),
    )
    expanded = rows.where(F.col("_from") <= F.col("_to")).select(
        "loyaltyCardKey",
        "club",
        "_created",
        "_deleted",
        F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("_month"),
    ).withColumn("month_end", F.last_day("_month"))
    live = expanded.where(
        (F.col("_created") <= F.col("month_end"))
        & (F.col("_deleted").isNull() | (F.col("_deleted") > F.col("month_end")))
    )
    return live.groupBy("month_end", "club").agg(
        F.count(F.lit(1)).alias("memberships"),
        F.count_distinct("loyaltyCardKey").alias("cards"),
    )


def pass_holders(pass_cards: DataFrame) -> DataFrame:
    """Latest pass creation date per card, with a constant flag."""
    return pass_cards.groupBy(F.col("loy_card_key").alias("card_key")).agg(
        F.max("crea_dt").alias("latest_date")
    ).withColumn("is_pass", F.lit(1))


def pass_renewals(pass_cards: DataFrame) -> DataFrame:
    """Pass cards with two or more distinct pass dates, with every date."""
    return (
        pass_cards.groupBy(F.col("loy_card_key").alias("card_key"))
        .agg(
            F.count_distinct("crea_dt").alias("passes"),
            F.min("crea_dt").alias("first_date"),
            F.max("crea_dt").alias("latest_date"),
            F.sort_array(F.collect_set("crea_dt")).alias("dates"),
        )
        .where(F.col("passes") >= 2)
    )
