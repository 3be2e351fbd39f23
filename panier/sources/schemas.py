"""Declared schemas of the loyalty source tables.

Reading with a declared schema keeps the jobs independent of file footers,
lets the Parquet reader prune nested fields, and makes a changed upstream type
fail at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 4)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


SALE_LINE = StructType(
    _s("barcode", "departmentKey", "saleTransactionLineTypeCode")
    + [
        StructField("saleAmountWithTax", MONEY),
        StructField("saleUnitQuantity", MONEY),
        StructField("immediateRewardAmountWithTax", MONEY),
        StructField("deferredRewardAmountWithTax", MONEY),
    ]
)

SALE_RECEIPTS = StructType(
    _s("saleTransactionKey", "saleTransactionOperationalKey")
    + [StructField("creationDate", DateType())]
    + _s(
        "loyaltyCardKey",
        "pointOfSaleCode",
        "deliveryChainTypeKey",
        "deliveryPlaceFunctionGlnKey",
        "recordSource",
        "businessServiceName",
        "cardFlag",
        "trxSalesFlag",
    )
    + [
        StructField("ingestedAt", TimestampType()),
        StructField("saleTransactionLineList", ArrayType(SALE_LINE)),
    ]
)

LOCATIONS = StructType(
    _s(
        "locationKey",
        "locationName",
        "format",
        "formatKey",
        "bannerKey",
        "banner",
        "stoIntFlag",
        "stoIntDesc",
        "stoSimGrpdesc",
    )
    + [
        StructField("locationType", StructType(_s("locationTypeKey", "locationTypeCode"))),
        StructField(
            "additionalPartyIdentifications",
            ArrayType(StructType(_s("additionalPartyIdentificationTypeCode", "additionalPartyIdentification"))),
        ),
        StructField("organisation", ArrayType(StructType(_s("satelliteDesc", "regionDesc")))),
        StructField("financialManagement", ArrayType(StructType(_s("aclGrpDesc")))),
    ]
)

BARCODES = StructType(
    _s("barcode", "brandtypekey", "sectorKey") + [StructField("structHyp", StructType(_s("hypSectorKey")))]
)

PERIPHERAL_ACTIVITIES = StructType(
    _s("chainTypeKey", "departmentKey")
    + [
        StructField("beginDate", DateType()),
        StructField("endDate", DateType()),
        StructField("peripheralActivityFlag", BooleanType()),
    ]
)

CARD_HOLDERS = StructType(
    _s("loyaltyCardKey", "loyaltyAccountKey")
    + [StructField("loyaltyAccountTestFlag", BooleanType())]
    + _s("individualKey", "householdKey", "recordSource")
)

CARD_LINKS = StructType(_s("individualKey", "recordSource", "loyaltyCardKey") + [StructField("defaultFlag", BooleanType())])

APP_USERS = StructType(_s("appUserKey", "individualKey", "appUserStatus"))

APP_ACTIVITY = StructType(
    _s("appUserKey", "appUserStatus") + [StructField("date", DateType()), StructField("openAppFlag", IntegerType())]
)

SUBSCRIPTIONS = StructType(
    _s("individualSubscriptionChannelValue", "individualSubscriptionTypeCode")
    + [
        StructField("individualSubscriptionActiveFlag", BooleanType()),
        StructField("individualSubscriptionStartDatetime", TimestampNTZType()),
        StructField("individualSubscriptionEndDatetime", TimestampNTZType()),
    ]
)

HOUSEHOLD_SEGMENTS = StructType(
    _s("householdId", "segmentId", "segmentationCode", "segmentCode", "segmentName")
    + [
        StructField("monthUpdatedate", DateType()),
        StructField("segmentContextInfomationList", ArrayType(StructType(_s("contextCode", "contextValue")))),
    ]
)

ACCOUNT_CLUBS = StructType(
    _s("loyaltyCardKey", "clubName")
    + [StructField("creationDatetime", TimestampNTZType()), StructField("deletionDatetime", TimestampNTZType())]
)

PASS_CARDS = StructType(_s("loy_card_key") + [StructField("crea_dt", DateType())])

SOURCE_SCHEMAS: dict[str, StructType] = {
    "sale_receipts": SALE_RECEIPTS,
    "locations": LOCATIONS,
    "barcodes": BARCODES,
    "peripheral_activities": PERIPHERAL_ACTIVITIES,
    "card_holders": CARD_HOLDERS,
    "card_links": CARD_LINKS,
    "app_users": APP_USERS,
    "app_activity": APP_ACTIVITY,
    "subscriptions": SUBSCRIPTIONS,
    "household_segments": HOUSEHOLD_SEGMENTS,
    "account_clubs": ACCOUNT_CLUBS,
    "pass_cards": PASS_CARDS,
}


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in spec])


MEASURE = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)

# The ticket fact table, partitioned by sale day.
TICKET_FACTS = _fields(
    [
        ("ticket_id", StringType()),
        ("household_id", StringType()),
        ("card_key", StringType()),
        ("channel", StringType()),
        ("store", StringType()),
        ("region", StringType()),
        ("store_gln", StringType()),
        ("till", StringType()),
        ("till_trx_id", StringType()),
    ]
    + [
        (m, MEASURE)
        for m in (
            "revenue",
            "units",
            "revenue_own",
            "units_own",
            "revenue_food",
            "units_food",
            "revenue_food_own",
            "units_food_own",
            "reward_now",
            "reward_deferred",
        )
    ]
    + [("day", DateType())]
)

# The monthly cells table, partitioned by month.
MONTHLY_CELLS = _fields(
    [
        ("channel", StringType()),
        ("store", StringType()),
        ("region", StringType()),
        ("is_club", IntegerType()),
        ("is_app", IntegerType()),
        ("is_subscriber", IntegerType()),
        ("is_pass", IntegerType()),
        ("seg_style", StringType()),
        ("seg_lifestage", StringType()),
        ("seg_rhythm", StringType()),
        ("seg_mix", IntegerType()),
        ("seg_mix_online", IntegerType()),
        ("tickets_all", LongType()),
        ("revenue_all", TOTAL),
        ("household_ids", ArrayType(LongType())),
        ("tickets", LongType()),
    ]
    + [
        (m, TOTAL)
        for m in (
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
        )
    ]
    + [("month", DateType())]
)

# The sales cube, partitioned by reference date.
SALES_CUBE = _fields(
    [(c, StringType()) for c in ("period", "channel", "region", "store", "customer")]
    + [(c, LongType()) for c in ("tickets_all", "tickets", "households")]
    + [("revenue_all", TOTAL), *((f.name, TOTAL) for f in MONTHLY_CELLS.fields[-11:-1]), ("ref_date", DateType())]
)

# One row per reporting run, month and channel; rows are only ever added.
REPORT_RUNS = _fields(
    [
        ("run_date", DateType()),
        ("month", DateType()),
        ("channel", StringType()),
        ("tickets", LongType()),
        ("households", LongType()),
        ("revenue", TOTAL),
        ("revenue_change", TOTAL),
    ]
)
