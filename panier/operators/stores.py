"""Store dimension and store referential checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, Rules

STORE_COLUMNS = [
    "store_format",
    "store",
    "area",
    "region",
    "location_key",
    "sto_int_flag",
    "sto_int_desc",
    "store_type",
    "location_type_key",
    "chain_type_desc",
    "format_key",
    "format",
    "banner_key",
    "banner",
    "acl_group",
    "anabel",
    "gln",
    "fin_key",
    "site_key",
    "syc_key",
]


def store_format_class(fmt: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """First case-sensitive substring match of the format; else the drive class."""
    expr = None
    for needle, label in rules.format_classes:
        cond = fmt.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.format_default)


def _greatest_identifier(ids: Column, type_code: str) -> Column:
    """Greatest identifier of one type over the location's identifier list."""
    of_type = F.filter(ids, lambda x: x["additionalPartyIdentificationTypeCode"] == F.lit(type_code))
    return F.array_max(F.transform(of_type, lambda x: x["additionalPartyIdentification"]))


def store_dimension(locations: DataFrame, excluded=(), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per location, catchment area, region and finance group.

    Each location is paired with every element of its organisation and
    finance-group lists (a location with any of its three lists empty or NULL
    has no row), listed sites are left out, the format is classed, and the
    greatest identifier of each of the five types becomes a column. The
    identifier spread works on the array in place, so only the organisation
    and finance-group lists are exploded.
    """
    ids = F.col("additionalPartyIdentifications")
    base = locations.where(F.size(ids) > 0)
    excluded = list(excluded) or list(rules.excluded_locations)
    if excluded:
        base = base.where(~F.col("locationKey").isin(excluded))
    rows = (
        base.withColumn("org", F.explode("organisation"))
        .withColumn("fin", F.explode("financialManagement"))
        .select(
            store_format_class(F.col("format"), rules).alias("store_format"),
            F.col("locationName").alias("store"),
            F.col("org.satelliteDesc").alias("area"),
            F.col("org.regionDesc").alias("region"),
            F.col("locationKey").alias("location_key"),
            F.col("stoIntFlag").alias("sto_int_flag"),
            F.col("stoIntDesc").alias("sto_int_desc"),
            F.col("stoSimGrpdesc").alias("store_type"),
            F.col("locationType.locationTypeKey").alias("location_type_key"),
            F.col("locationType.locationTypeCode").alias("chain_type_desc"),
            F.col("formatKey").alias("format_key"),
            F.col("format"),
            F.col("bannerKey").alias("banner_key"),
            F.col("banner"),
            F.col("fin.aclGrpDesc").alias("acl_group"),
            *[_greatest_identifier(ids, code).alias(name) for code, name in rules.identifier_columns],
        )
    )
    return rows.distinct().select(STORE_COLUMNS)


def store_gln_conflicts(stores: DataFrame) -> DataFrame:
    """GLNs found on two or more store rows, which multiply joined sales."""
    return (
        stores.where(F.col("gln").isNotNull())
        .groupBy("gln")
        .agg(
            F.count(F.lit(1)).alias("store_rows"),
            F.count_distinct("location_key").alias("locations"),
            F.sort_array(F.collect_set("region")).alias("regions"),
        )
        .where(F.col("store_rows") >= 2)
    )


def store_namesakes(stores: DataFrame) -> DataFrame:
    """Distinct locations sharing a store name within a format and region."""
    return (
        stores.groupBy("store_format", "region", "store")
        .agg(
            F.count_distinct("location_key").alias("locations"),
            F.sort_array(F.collect_set("location_key")).alias("location_keys"),
        )
        .where(F.col("locations") >= 2)
    )
