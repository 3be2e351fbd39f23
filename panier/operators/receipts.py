"""Receipts as delivered: latest versions, flat lines, validation and arrival checks.

Receipts arrive more than once: exact replays repeat a row, and corrected
re-sends repeat the receipt key with a later `ingestedAt`. Every job that
reads sales first reduces them to the latest version of each key.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_range_filter
from ..functions.joins import spread_null_key
from ..sources.sinks import stage

KEY = "saleTransactionKey"
ARRIVAL = "ingestedAt"
LINES = "saleTransactionLineList"
# Words of 64 bits in the filter that finds receipts delivered again.
FILTER_WORDS = 1 << 18


def _split_repeated(rows: DataFrame, versions: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(single, repeated): the `rows` whose keys occur once in `versions`, and
    the others, among which are few single ones.

    Most receipts arrive once. Telling them apart takes only their keys'
    hashes, so that whole receipts, with all their lines, are shuffled and
    sorted only where there is something to choose from. The hashes that
    occur again are kept as bits of a filter of at most 2 MB.
    """
    again = versions.groupBy(F.xxhash64(*keys).alias("_hash")).count().where("count > 1")
    filled = again.groupBy(_word(F.col("_hash")).alias("_word")).agg(F.bit_or(_bit(F.col("_hash"))).alias("_bits"))
    own = F.xxhash64(*keys)
    marked = rows.join(F.broadcast(filled), _word(own) == F.col("_word"), "left")
    repeated = F.coalesce(F.col("_bits").bitwiseAND(_bit(own)) != 0, F.lit(False))
    return tuple(marked.where(side).drop("_word", "_bits") for side in (~repeated, repeated))


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))


def _bit(key_hash: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int"))


def latest_receipts(receipts: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """The latest version of every receipt whose sale day is in [start, end].

    Only the receipts of the day range are read in full. Those that arrived
    more than once are shuffled by receipt key and the top row per key is kept
    (exact copies tie and collapse to one). When a range is given, a receipt
    is dropped if a later version of it lies outside the range: that check
    reads only the key and arrival columns of other days' rows that arrived
    after the first row in range.
    """
    in_range = receipts.where(day_range_filter("creationDate", start, end))
    whole = start is None and end is None
    versions = in_range.select(KEY)
    if not whole:
        # As a literal, so that the scan skips files and row groups by it.
        earliest = in_range.agg(F.min(F.unix_micros(ARRIVAL))).first()[0]
        later = F.col(ARRIVAL) > F.timestamp_micros(F.lit(earliest).cast("bigint"))
        outside = receipts.where(~day_range_filter("creationDate", start, end) & later).select(
            F.col(KEY).alias("_k"), F.col(ARRIVAL).alias("_t")
        )
        versions = versions.union(outside.select("_k"))
    single, repeated = _split_repeated(in_range, versions, [KEY])
    w = Window.partitionBy(KEY).orderBy(F.col(ARRIVAL).desc())
    latest = repeated.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if not whole:
        latest = latest.join(outside, (latest[KEY] == outside["_k"]) & (outside["_t"] > latest[ARRIVAL]), "left_anti")
    return single.union(latest)


def receipt_lines(receipts: DataFrame) -> DataFrame:
    """One row per element of each receipt's line list, with its 1-based
    position as `line_no`; empty and NULL lists give no row."""
    return receipts.select("*", F.posexplode(LINES).alias("_pos", "line")).withColumn(
        "line_no", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def receipt_lines_flat(receipts: DataFrame) -> DataFrame:
    """The latest version of every receipt, one row per sale line, with the
    receipt's header fields; every line type is kept."""
    lines = receipt_lines(latest_receipts(receipts))
    return lines.select(
        F.col(KEY).alias("ticket_id"),
        "line_no",
        F.col("creationDate").alias("day"),
        F.col("loyaltyCardKey").alias("card_key"),
        F.col("pointOfSaleCode").alias("till"),
        F.col("deliveryChainTypeKey").alias("chain"),
        F.col("deliveryPlaceFunctionGlnKey").alias("store_gln"),
        F.col("recordSource").alias("source"),
        F.col("businessServiceName").alias("service"),
        F.col("line.barcode").alias("barcode"),
        F.col("line.departmentKey").alias("department"),
        F.col("line.saleTransactionLineTypeCode").alias("line_type"),
        F.col("line.saleAmountWithTax").alias("amount"),
        F.col("line.saleUnitQuantity").alias("quantity"),
        F.col("line.immediateRewardAmountWithTax").alias("reward_now"),
        F.col("line.deferredRewardAmountWithTax").alias("reward_deferred"),
    )


def receipt_latest_versions(receipts: DataFrame) -> DataFrame:
    """Per receipt key: the latest version's day, arrival, sale flag and line
    count, with the number of copies and of distinct versions received."""
    latest = F.max_by(
        F.struct(
            F.col("creationDate").alias("day"),
            F.col(ARRIVAL).alias("ingested_at"),
            F.col("trxSalesFlag").alias("sales_flag"),
            F.coalesce(F.size(LINES), F.lit(0)).alias("line_count"),
        ),
        F.col(ARRIVAL),
    )
    return (
        receipts.groupBy(KEY)
        .agg(
            latest.alias("v"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(ARRIVAL).alias("versions"),
        )
        .select(
            F.col(KEY).alias("ticket_id"),
            "v.day",
            "v.ingested_at",
            "v.sales_flag",
            F.greatest(F.col("v.line_count"), F.lit(0)).cast("int").alias("line_count"),
            "copies",
            "versions",
        )
    )


def late_receipt_days(receipts: DataFrame, loaded_at: datetime) -> DataFrame:
    """Sale days with receipt rows that arrived after `loaded_at`: the days a
    reload must cover."""
    return (
        receipts.where(F.col(ARRIVAL) > F.lit(loaded_at))
        .groupBy(F.col("creationDate").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct(KEY).alias("late_tickets"),
            F.min(ARRIVAL).alias("first_arrival"),
            F.max(ARRIVAL).alias("last_arrival"),
        )
    )


def _known_glns(stores: DataFrame) -> DataFrame:
    return stores.where(F.col("gln").isNotNull()).select(F.col("gln").alias("_gln")).distinct()


def _known_cards(card_holders: DataFrame) -> DataFrame:
    return card_holders.select(F.col("loyaltyCardKey").alias("_card")).distinct()


def with_reference_checks(receipts: DataFrame, stores: DataFrame, card_holders: DataFrame) -> DataFrame:
    """Adds `store_known` and `card_known` flags by left joins to the distinct
    store GLNs and unknown card keys. The unknown cards are found first, from
    the keys alone: they are few as a rule, and then the receipts join them
    without a shuffle. Anonymous receipts join on a spread key, so their shared
    NULL key never lands in one task."""
    glns = _known_glns(stores).withColumn("_gln_ok", F.lit(True))
    used = receipts.select(F.col("loyaltyCardKey").alias("_card")).where("_card IS NOT NULL").distinct()
    unknown = stage(used.join(_known_cards(card_holders), "_card", "left_anti"), "unknown-cards")
    cards = unknown.withColumn("_card_unknown", F.lit(True))
    with_store = receipts.join(glns, F.col("deliveryPlaceFunctionGlnKey") == F.col("_gln"), "left")
    with_card = with_store.join(
        cards, spread_null_key("loyaltyCardKey", F.concat_ws("|", KEY, ARRIVAL)) == F.col("_card"), "left"
    )
    return (
        with_card.withColumn("store_known", F.coalesce(F.col("_gln_ok"), F.lit(False)))
        .withColumn("card_known", F.col("_card_unknown").isNull())
        .drop("_gln", "_gln_ok", "_card", "_card_unknown")
    )


def receipt_validation(receipts: DataFrame, stores: DataFrame, card_holders: DataFrame) -> DataFrame:
    """Every received receipt version with the names of the rules it fails.

    Returns all distinct (receipt key, arrival) rows with a `reasons` array
    (empty when the row passes); `quarantined` and `clean` split it.
    """
    single, repeated = _split_repeated(receipts, receipts, [KEY, ARRIVAL])
    distinct = single.union(repeated.dropDuplicates([KEY, ARRIVAL]))
    checked = with_reference_checks(distinct, stores, card_holders)
    lines = F.col(LINES)
    bad_line = F.exists(
        lines,
        lambda x: x["saleAmountWithTax"].isNull()
        | x["saleUnitQuantity"].isNull()
        | x["departmentKey"].isNull(),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.coalesce(F.size(lines), F.lit(0)) <= 0, F.lit("no_lines")),
            F.when(~F.col("store_known"), F.lit("unknown_store")),
            F.when(~F.col("card_known"), F.lit("unknown_card")),
            F.when(F.coalesce(bad_line, F.lit(False)), F.lit("bad_line")),
        )
    )
    return checked.withColumn("reasons", F.sort_array(reasons))


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") > 0).select(
        F.col(KEY).alias("ticket_id"),
        F.col(ARRIVAL).alias("ingested_at"),
        F.col("creationDate").alias("day"),
        F.col("deliveryPlaceFunctionGlnKey").alias("store_gln"),
        "reasons",
    )


def clean(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") == 0).drop("reasons", "store_known", "card_known")


def unknown_references_daily(receipts: DataFrame, stores: DataFrame, card_holders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Per sale day, latest receipts and their lines that reference stores,
    cards or barcodes missing from the referentials."""
    latest = with_reference_checks(latest_receipts(receipts), stores, card_holders)
    per_receipt = latest.select(
        "creationDate",
        KEY,
        (~F.col("store_known")).alias("unknown_store"),
        (~F.col("card_known")).alias("unknown_card"),
    )
    receipts_daily = per_receipt.groupBy(F.col("creationDate").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if("unknown_store").alias("unknown_store"),
        F.count_if("unknown_card").alias("unknown_card"),
    )
    known_barcodes = barcodes.select(F.col("barcode").alias("_bc")).distinct().withColumn("_bc_ok", F.lit(True))
    lines = receipt_lines(latest.select("creationDate", LINES)).select(
        "creationDate", F.col("line.barcode").alias("barcode")
    )
    lines = lines.join(known_barcodes, F.col("barcode") == F.col("_bc"), "left")
    lines_daily = lines.groupBy(F.col("creationDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_bc_ok").isNull()).alias("unknown_barcode"),
    )
    return (
        receipts_daily.join(lines_daily, "day", "left")
        .select(
            "day",
            "receipts",
            "unknown_store",
            "unknown_card",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("unknown_barcode", F.lit(0)).cast("bigint").alias("unknown_barcode"),
        )
    )
