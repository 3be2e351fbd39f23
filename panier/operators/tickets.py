"""From receipts to ticket facts: sales channel, core sale lines, ticket measures.

Only receipts that arrived more than once are shuffled to pick their latest
version. Stores, activities and up to some millions of products join by
broadcast, so lines add up to tickets in the tasks that read them, and only
tickets are shuffled. Households are attached after lines have become tickets;
anonymous tickets join on a spread key that matches nothing, so the NULL card
key never gathers in one task.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_few, spread_null_key
from ..functions.rules import DEFAULT_RULES, TICKET_MEASURES, Rules
from .receipts import KEY, LINES, latest_receipts, receipt_lines

CHANNEL_COLUMNS = [
    "ticket_id",
    "day",
    "store_gln",
    "store",
    "region",
    "store_format",
    "channel",
    "activity_chain",
]

LINE_COLUMNS = [
    "ticket_id",
    "day",
    "store",
    "region",
    "channel",
    "line_no",
    "barcode",
    "department",
    "amount",
    "quantity",
    "reward_now",
    "reward_deferred",
    "is_own",
    "is_food",
]

TICKET_KEYS = [
    "ticket_id",
    "day",
    "household_id",
    "card_key",
    "channel",
    "store",
    "region",
    "store_gln",
    "till",
    "till_trx_id",
]

TICKET_COLUMNS = TICKET_KEYS + list(TICKET_MEASURES)


def is_drive(rules: Rules = DEFAULT_RULES) -> Column:
    till = F.col("pointOfSaleCode")
    chain = F.col("deliveryChainTypeKey")
    source = F.col("recordSource")
    return (
        (till == rules.drive_till)
        | ((till == rules.drive_till_sup) & (chain == rules.drive_chain_sup))
        | ((till == rules.drive_till_web) & ((source == rules.drive_source_web) | (chain == rules.drive_chain_ecm)))
    )


def channel_of(rules: Rules = DEFAULT_RULES) -> Column:
    """Ordered channel rules; a test on a NULL value fails, so a NULL service
    never passes a `service <> 'CLCV'` test and ends at the last rule."""
    till = F.col("pointOfSaleCode")
    service = F.col("businessServiceName")
    not_clcv = service != rules.service_clcv
    fmt = F.col("store_format")
    drive = F.coalesce(is_drive(rules), F.lit(False))

    def own_format(label: str, excluded) -> Column:
        return F.coalesce((fmt == label) & ~till.isin(list(excluded)) & not_clcv, F.lit(False))

    return (
        F.when(drive & F.coalesce(not_clcv, F.lit(False)), rules.channel_drive)
        .when(own_format(rules.channel_hyper, rules.hyper_excluded_tills), rules.channel_hyper)
        .when(own_format(rules.channel_market, rules.market_excluded_tills), rules.channel_market)
        .when(own_format(rules.channel_proxi, rules.proxi_excluded_tills), rules.channel_proxi)
        .when(F.coalesce(service == rules.service_clcv, F.lit(False)), rules.channel_clcv)
        .otherwise(rules.channel_other)
    )


def activity_chain_of(rules: Rules = DEFAULT_RULES) -> Column:
    drive = F.coalesce(is_drive(rules), F.lit(False))
    web_or_store = F.coalesce(F.col("recordSource").isin(list(rules.drive_activity_sources)), F.lit(False))
    return F.when(drive & web_or_store, F.lit(rules.drive_activity_chain)).otherwise(F.col("deliveryChainTypeKey"))


def channel_receipts(latest: DataFrame, stores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Latest receipts joined to their store rows, with channel and the chain
    used for the activity lookup. Unknown stores drop out; a GLN on several
    store rows gives one row per store row."""
    store_cols = stores.where(F.col("gln").isNotNull()).select(
        F.col("gln").alias("_store_gln"), "store", "region", "store_format"
    )
    joined = latest.join(F.broadcast(store_cols), latest["deliveryPlaceFunctionGlnKey"] == store_cols["_store_gln"], "inner")
    return joined.drop("_store_gln").withColumns(
        {
            "ticket_id": F.col(KEY),
            "day": F.col("creationDate"),
            "store_gln": F.col("deliveryPlaceFunctionGlnKey"),
            "channel": channel_of(rules),
            "activity_chain": activity_chain_of(rules),
        }
    )


def sales_channel(receipts: DataFrame, stores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each receipt, in its latest version, with its sales channel."""
    return channel_receipts(latest_receipts(receipts), stores, rules).select(CHANNEL_COLUMNS)


def core_activities(activities: DataFrame, rules: Rules) -> DataFrame:
    """Intervals in which a department belongs to a chain's core business."""
    return activities.where(F.col("peripheralActivityFlag") == F.lit(False)).select(
        F.col("chainTypeKey").alias("_chain"),
        F.col("departmentKey").alias("_dept"),
        F.col("beginDate").alias("_begin"),
        F.col("endDate").alias("_end"),
    )


def _product_flags(barcodes: DataFrame, rules: Rules) -> DataFrame:
    food = F.col("structHyp.hypSectorKey").isin(list(rules.food_hyp_sectors)) & F.col("sectorKey").isin(
        list(rules.food_sectors)
    )
    return barcodes.select(
        F.col("barcode").alias("_barcode"),
        F.coalesce(F.col("brandtypekey") == rules.own_brand_type, F.lit(False)).alias("_own"),
        F.coalesce(food, F.lit(False)).alias("_food"),
    )


def normal_lines(channelled: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of type 'N' of channelled receipts, with line fields as columns."""
    lines = receipt_lines(channelled).where(F.col("line.saleTransactionLineTypeCode") == rules.normal_line_type)
    return lines.withColumns(
        {
            "barcode": F.col("line.barcode"),
            "department": F.col("line.departmentKey"),
            "amount": F.col("line.saleAmountWithTax"),
            "quantity": F.col("line.saleUnitQuantity"),
            "reward_now": F.col("line.immediateRewardAmountWithTax"),
            "reward_deferred": F.col("line.deferredRewardAmountWithTax"),
        }
    ).drop("line", LINES)


def core_lines_of(channelled: DataFrame, barcodes: DataFrame, activities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normal lines whose department is non-peripheral for the receipt's
    activity chain on its day, with own-brand and food flags. Each matching
    activity interval gives one row, so overlapping intervals repeat a line."""
    lines = normal_lines(channelled, rules)
    acts = core_activities(activities, rules)
    core = lines.join(
        F.broadcast(acts),
        (F.col("activity_chain") == F.col("_chain"))
        & (F.col("department") == F.col("_dept"))
        & F.col("day").between(F.col("_begin"), F.col("_end")),
        "inner",
    ).drop("_chain", "_dept", "_begin", "_end")
    products = broadcast_if_few(_product_flags(barcodes, rules))
    flagged = core.join(products, core["barcode"] == products["_barcode"], "left")
    return flagged.withColumns(
        {"is_own": F.coalesce(F.col("_own"), F.lit(False)), "is_food": F.coalesce(F.col("_food"), F.lit(False))}
    ).drop("_barcode", "_own", "_food")


def core_sale_lines(
    receipts: DataFrame,
    stores: DataFrame,
    barcodes: DataFrame,
    activities: DataFrame,
    start: date | None = None,
    end: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Normal sale lines of core departments for the sale days in [start, end]."""
    channelled = channel_receipts(latest_receipts(receipts, start, end), stores, rules)
    return core_lines_of(channelled, barcodes, activities, rules).select(LINE_COLUMNS)


def household_lookup(card_households: DataFrame) -> DataFrame:
    """Distinct (card, household) pairs with the number of register rows that
    link them, so a ticket's sums count each linking row as a join would."""
    return card_households.groupBy(
        F.col("card_key").alias("_card"), F.col("household_id")
    ).agg(F.count(F.lit(1)).alias("_links"))


def _whole(value: str) -> Column:
    """An amount with four decimals as a whole number of ten-thousandths."""
    return (F.col(value) * 10000).cast("bigint")


def _total(value: Column) -> Column:
    """The sum of whole ten-thousandths as an amount again."""
    return (F.sum(value).cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast("decimal(28,4)")


def ticket_measures(core: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-ticket sums of revenue, signed units and rewards for four scopes.
    A line outside a scope adds 0 to it, so a ticket without own-brand lines
    has 0, not NULL, as its own-brand revenue. The rows also keep the columns
    named in `carry`, which every line of a ticket must share. Whole numbers
    are added, which is much faster than adding decimals and as exact."""
    core = core.withColumns({c: _whole(c) for c in ("amount", "quantity", "reward_now", "reward_deferred")})
    amount = F.col("amount")
    qty = F.col("quantity")
    units_all = F.when((amount < 0) & (qty > 0), -qty).otherwise(qty)
    units_scoped = F.when((amount > 0) & (qty > 0), qty).when((amount < 0) & (qty > 0), -qty).otherwise(F.lit(0))
    scopes = {
        "own": F.col("is_own"),
        "food": F.col("is_food"),
        "food_own": F.col("is_own") & F.col("is_food"),
    }
    aggs = [_total(amount).alias("revenue"), _total(units_all).alias("units")]
    for name, cond in scopes.items():
        aggs.append(_total(F.when(cond, amount).otherwise(0)).alias(f"revenue_{name}"))
        aggs.append(_total(F.when(cond, units_scoped).otherwise(0)).alias(f"units_{name}"))
    aggs += [_total(F.col(c)).alias(c) for c in ("reward_now", "reward_deferred")]
    keys = [
        F.col("ticket_id"),
        F.col("day"),
        F.col("loyaltyCardKey").alias("card_key"),
        F.col("channel"),
        F.col("store"),
        F.col("region"),
        F.col("store_gln"),
        F.col("pointOfSaleCode").alias("till"),
        F.substring(F.col("saleTransactionOperationalKey"), 4, 2).alias("till_trx_id"),
    ]
    return core.groupBy(*keys, *carry).agg(*aggs)


def attach_households(
    tickets: DataFrame, card_households: DataFrame, rules: Rules = DEFAULT_RULES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Adds `household_id` from the card register; a card in two households
    gives two rows, an unknown or absent card gives NULL. Anonymous tickets
    join on a spread key that matches nothing, so they do not pile into the
    task of the NULL key. Columns named in `carry` are kept beside the facts'."""
    lookup = household_lookup(card_households)
    keyed = tickets.withColumn("_card_key", spread_null_key("card_key", "ticket_id"))
    joined = keyed.join(lookup, F.col("_card_key") == F.col("_card"), "left")
    repeated = F.col("_links") > 1
    return joined.withColumns(
        {m: F.when(repeated, F.col(m) * F.col("_links")).otherwise(F.col(m)).cast("decimal(18,4)") for m in TICKET_MEASURES}
    ).select(*TICKET_COLUMNS, *carry)


def ticket_facts(
    receipts: DataFrame,
    stores: DataFrame,
    barcodes: DataFrame,
    activities: DataFrame,
    card_households: DataFrame,
    start: date | None = None,
    end: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One fact per ticket, household and store row for sale days in
    [start, end]: revenue and signed units for all lines, own brand, food and
    own-brand food, and both rewards. Tickets with no core line are absent."""
    channelled = channel_receipts(latest_receipts(receipts, start, end), stores, rules)
    core = core_lines_of(channelled, barcodes, activities, rules)
    return attach_households(ticket_measures(core), card_households, rules)


def peripheral_excluded_revenue(
    receipts: DataFrame,
    stores: DataFrame,
    activities: DataFrame,
    start: date | None = None,
    end: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Normal lines that the core-department filter removes, per month,
    activity chain and department: no non-peripheral interval matches."""
    channelled = channel_receipts(latest_receipts(receipts, start, end), stores, rules)
    lines = normal_lines(channelled, rules).select("activity_chain", "department", "day", "amount", "ticket_id", "line_no")
    acts = core_activities(activities, rules)
    removed = lines.join(
        F.broadcast(acts),
        (F.col("activity_chain") == F.col("_chain"))
        & (F.col("department") == F.col("_dept"))
        & F.col("day").between(F.col("_begin"), F.col("_end")),
        "left_anti",
    )
    return removed.groupBy(
        F.trunc("day", "month").alias("month"), "activity_chain", "department"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
    )
