"""Jobs of the shared layer: the dimension tables the ticket load and the
report read, and the referential checks that explain their duplicates.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame. The SQL constants beside them state the same results
over the source tables by name, as a readable specification and a test.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import add_months, add_years, month_first, previous_month_end
from ..functions.rules import DEFAULT_RULES
from ..operators import households as hh_ops
from ..operators import identity as identity_ops
from ..operators import quality as quality_ops
from ..operators import segments as seg_ops
from ..operators import stores as store_ops
from .context import DEFAULT_AS_OF, LoyaltyRun
from .sqltext import d
from .warehouse import publish

AS_OF = DEFAULT_AS_OF
LAST_MONTH_END = previous_month_end(AS_OF)


def store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension: format class, name, area, region and identifiers."""
    return publish(LoyaltyRun(spark, tables_dir).stores, "stores")


def card_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid card → account → household links."""
    return publish(LoyaltyRun(spark, tables_dir).card_households, "card_households")


def subscription_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active paid-membership periods per household."""
    return publish(LoyaltyRun(spark, tables_dir).subscription_periods, "subscription_periods")


def app_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online persons resolved to households through their default card."""
    run = LoyaltyRun(spark, tables_dir)
    return hh_ops.app_identity(run.table("card_links"), run.table("card_holders"))


def app_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-months of app use over the two years ending last month."""
    return publish(LoyaltyRun(spark, tables_dir).app_active_months, "app_active_months")


def app_usage_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified app users who opened the app, and households reached, per month."""
    run = LoyaltyRun(spark, tables_dir)
    return hh_ops.app_usage_monthly(
        run.table("app_activity"), run.table("app_users"), run.table("card_links"), run.table("card_holders")
    )


def segment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child scores per household, segment and month."""
    return seg_ops.segment_scores(LoyaltyRun(spark, tables_dir).table("household_segments"))


def household_segment_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five forward-filled segment labels per household and month."""
    return publish(LoyaltyRun(spark, tables_dir).segment_months, "household_segment_months", ["month"])


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food-style moves between consecutive snapshots."""
    return seg_ops.segment_transitions(LoyaltyRun(spark, tables_dir).segment_months)


def segment_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food-style runs as validity intervals."""
    return seg_ops.segment_validity_intervals(LoyaltyRun(spark, tables_dir).segment_months)


def segment_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households whose snapshots skip months."""
    return seg_ops.segment_snapshot_gaps(LoyaltyRun(spark, tables_dir).table("household_segments"))


def active_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households with a carded sale in the last twelve full months."""
    return LoyaltyRun(spark, tables_dir).active_households


def club_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First enrolment month of active households with a live club membership."""
    return publish(LoyaltyRun(spark, tables_dir).club_members, "club_members")


def club_membership_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live memberships and member cards per club and month end."""
    return hh_ops.club_membership_counts(LoyaltyRun(spark, tables_dir).table("account_clubs"))


def pass_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest pass date per card."""
    return LoyaltyRun(spark, tables_dir).pass_holders


def pass_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewed pass cards with all their dates."""
    return hh_ops.pass_renewals(LoyaltyRun(spark, tables_dir).table("pass_cards"))


def card_household_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards linked to more than one household."""
    return hh_ops.card_household_conflicts(LoyaltyRun(spark, tables_dir).card_households)


def store_gln_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GLNs matching several store rows."""
    return store_ops.store_gln_conflicts(LoyaltyRun(spark, tables_dir).stores)


def store_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations sharing a store name within a format and region."""
    return store_ops.store_namesakes(LoyaltyRun(spark, tables_dir).stores)


def activity_interval_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping department activity intervals."""
    return quality_ops.activity_interval_overlaps(LoyaltyRun(spark, tables_dir).table("peripheral_activities"))


def household_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected identity clusters of cards, accounts, persons and households."""
    run = LoyaltyRun(spark, tables_dir)
    return identity_ops.household_identity_components(run.table("card_holders"), run.table("card_links"))


# ---------------------------------------------------------------------------
# Reference SQL of the jobs above, at the default reporting date.

_id_cols = ",\n  ".join(
    f"max(CASE WHEN id_type = '{code}' THEN id_value END) AS {name}" for code, name in DEFAULT_RULES.identifier_columns
)

STORE_DIMENSION_SQL = f"""
WITH flat AS (
  SELECT l.*, o.satelliteDesc AS area, o.regionDesc AS region, f.aclGrpDesc AS acl_group,
         i.additionalPartyIdentificationTypeCode AS id_type, i.additionalPartyIdentification AS id_value
  FROM locations l, unnest(l.additionalPartyIdentifications) u0(i), unnest(l.organisation) u1(o),
       unnest(l.financialManagement) u2(f)
)
SELECT
  CASE WHEN contains(format, 'HYPERMARCHES') THEN '1- HYPER'
       WHEN contains(format, 'SUPERMARCHES') THEN '2- MARKET'
       WHEN contains(format, 'PROXIMITE') THEN '3- PROXI'
       ELSE '4- DRIVE' END AS store_format,
  locationName AS store, area, region, locationKey AS location_key, stoIntFlag AS sto_int_flag,
  stoIntDesc AS sto_int_desc, stoSimGrpdesc AS store_type,
  struct_extract(locationType, 'locationTypeKey') AS location_type_key,
  struct_extract(locationType, 'locationTypeCode') AS chain_type_desc,
  formatKey AS format_key, format, bannerKey AS banner_key, banner, acl_group,
  {_id_cols}
FROM flat
GROUP BY ALL
"""

CARD_HOUSEHOLDS_SQL = """
SELECT DISTINCT loyaltyCardKey AS card_key, loyaltyAccountKey AS account_key, householdKey AS household_id
FROM card_holders
WHERE loyaltyAccountTestFlag = false AND recordSource = '8'
  AND loyaltyAccountKey IS NOT NULL AND individualKey IS NOT NULL AND householdKey IS NOT NULL
"""

SUBSCRIPTION_PERIODS_SQL = f"""
WITH card_hh AS ({CARD_HOUSEHOLDS_SQL}),
subs AS (
  SELECT individualSubscriptionChannelValue AS account,
         CAST(individualSubscriptionStartDatetime AS DATE) AS start_date,
         CAST(individualSubscriptionEndDatetime AS DATE) AS end_date
  FROM subscriptions
  WHERE starts_with(individualSubscriptionTypeCode, 'CPLUS') AND individualSubscriptionActiveFlag = true
    AND CAST(individualSubscriptionStartDatetime AS DATE)
        BETWEEN {d(add_months(month_first(AS_OF), -25))} AND {d(LAST_MONTH_END)}
)
SELECT DISTINCT h.household_id, s.start_date, s.end_date
FROM subs s LEFT JOIN (SELECT DISTINCT account_key, household_id FROM card_hh) h ON s.account = h.account_key
"""

APP_IDENTITY_SQL = """
WITH persons AS (SELECT DISTINCT individualKey FROM card_links WHERE recordSource = '0'),
cards AS (
  SELECT DISTINCT individualKey, loyaltyCardKey FROM card_links WHERE recordSource = '0' AND defaultFlag = true
)
SELECT DISTINCT p.individualKey AS individual_key, c.loyaltyCardKey AS card_key,
       h.householdKey AS household_id, h.loyaltyAccountTestFlag AS test_flag
FROM persons p
LEFT JOIN cards c ON p.individualKey = c.individualKey
LEFT JOIN card_holders h ON c.loyaltyCardKey = h.loyaltyCardKey
"""

APP_REACH_SQL = """
SELECT DISTINCT u.appUserKey, h.householdKey AS household_id
FROM app_users u
JOIN card_links c ON u.individualKey = c.individualKey AND c.recordSource = '0' AND c.defaultFlag = true
JOIN card_holders h ON c.loyaltyCardKey = h.loyaltyCardKey
WHERE u.appUserStatus = 'identified' AND h.householdKey IS NOT NULL
"""

APP_ACTIVE_MONTHS_SQL = f"""
WITH um AS (
  SELECT appUserKey, CAST(date_trunc('month', date) AS DATE) AS month
  FROM app_activity
  WHERE appUserStatus = 'identified' AND date BETWEEN {d(add_years(LAST_MONTH_END, -2))} AND {d(LAST_MONTH_END)}
  GROUP BY 1, 2
  HAVING max(openAppFlag) = 1
),
reach AS ({APP_REACH_SQL})
SELECT DISTINCT r.household_id, um.month FROM um JOIN reach r ON um.appUserKey = r.appUserKey
"""

APP_USAGE_MONTHLY_SQL = f"""
WITH um AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, appUserKey,
         count(*) FILTER (WHERE openAppFlag = 1) AS open_rows, max(openAppFlag) = 1 AS opened
  FROM app_activity WHERE appUserStatus = 'identified'
  GROUP BY 1, 2
),
reach AS ({APP_REACH_SQL}),
hh AS (SELECT um.month, count(DISTINCT r.household_id) AS households FROM um JOIN reach r USING (appUserKey) WHERE um.opened GROUP BY 1)
SELECT um.month, count(*) FILTER (WHERE um.opened) AS active_users, CAST(sum(open_rows) AS BIGINT) AS day_rows,
       CAST(coalesce(max(hh.households), 0) AS BIGINT) AS households
FROM um LEFT JOIN hh USING (month)
GROUP BY um.month
"""

SEGMENT_SCORES_SQL = f"""
SELECT CAST(householdId AS BIGINT) AS household_id, segmentId AS segment_id, monthUpdatedate AS month,
       max(CASE WHEN c.contextCode = 'SCORE_02' THEN TRY_CAST(c.contextValue AS DOUBLE) ELSE 0 END) AS score_02,
       max(CASE WHEN c.contextCode = 'SCORE_35' THEN TRY_CAST(c.contextValue AS DOUBLE) ELSE 0 END) AS score_35
FROM household_segments, unnest(segmentContextInfomationList) u(c)
WHERE monthUpdatedate >= {d(DEFAULT_RULES.segments_since)}
GROUP BY 1, 2, 3
"""

SEGMENT_HISTORY_SQL = f"""
WITH scores AS ({SEGMENT_SCORES_SQL}),
seg_rows AS (
  SELECT CAST(householdId AS BIGINT) AS household_id, segmentId AS segment_id, monthUpdatedate AS month,
         segmentationCode, segmentCode, segmentName
  FROM household_segments
  WHERE monthUpdatedate >= {d(DEFAULT_RULES.segments_since)}
    AND segmentationCode IN ('FOOD_MLT', 'MIX_MLT', 'MIX_ECOM', 'STRUCT_MLT', 'LSCRF_MLT')
    AND (segmentCode IS NOT NULL OR segmentName IS NOT NULL)
),
labelled AS (
  SELECT r.household_id, r.month, r.segmentationCode,
    CASE
      WHEN r.segmentationCode = 'FOOD_MLT' THEN
        CASE WHEN starts_with(segmentName, 'Bons plans') THEN 'Bons plans'
             WHEN starts_with(segmentName, 'Gourmet') THEN 'Gourmet'
             WHEN starts_with(segmentName, 'Budget') THEN 'Budget'
             WHEN starts_with(segmentName, 'Nutrition') THEN 'Nutrition'
             WHEN starts_with(segmentName, 'Pratique') THEN 'Pratique' END
      WHEN r.segmentationCode IN ('MIX_MLT', 'MIX_ECOM') THEN segmentName
      WHEN r.segmentationCode = 'STRUCT_MLT' THEN
        CASE WHEN segmentCode IN ('1', '2', '3', '4') THEN 'Nouveaux-Réactivés'
             WHEN segmentCode = '5' THEN 'Irréguliers'
             WHEN segmentCode = '6' THEN 'Mensuels'
             WHEN segmentCode = '7' THEN 'Bi-Mensuels'
             WHEN segmentCode = '8' THEN 'Hebdomadaires' END
      WHEN r.segmentationCode = 'LSCRF_MLT' THEN
        CASE WHEN segmentCode = '1' AND s.household_id IS NOT NULL AND (s.score_02 > 0 OR s.score_35 > 0)
               THEN '1. Familles -5ans'
             WHEN segmentCode = '1' AND s.household_id IS NOT NULL THEN '2. Familles +5ans'
             WHEN segmentCode IN ('2', '3', '4') THEN '3. Sans enfants -65ans'
             WHEN segmentCode = '5' THEN '4. Sans enfants +65ans' END
    END AS label
  FROM seg_rows r LEFT JOIN scores s USING (household_id, segment_id, month)
)
SELECT household_id, month,
  max(CASE WHEN segmentationCode = 'FOOD_MLT' THEN label END) AS seg_style,
  max(CASE WHEN segmentationCode = 'MIX_MLT' THEN label END) AS seg_mix,
  max(CASE WHEN segmentationCode = 'MIX_ECOM' THEN label END) AS seg_mix_online,
  max(CASE WHEN segmentationCode = 'STRUCT_MLT' THEN label END) AS seg_rhythm,
  max(CASE WHEN segmentationCode = 'LSCRF_MLT' THEN label END) AS seg_lifestage
FROM labelled GROUP BY 1, 2
"""

HOUSEHOLD_SEGMENT_MONTHS_SQL = f"""
WITH hist AS ({SEGMENT_HISTORY_SQL})
SELECT household_id, month,
  last_value(seg_style IGNORE NULLS) OVER w AS seg_style,
  last_value(seg_mix IGNORE NULLS) OVER w AS seg_mix,
  last_value(seg_mix_online IGNORE NULLS) OVER w AS seg_mix_online,
  last_value(seg_rhythm IGNORE NULLS) OVER w AS seg_rhythm,
  last_value(seg_lifestage IGNORE NULLS) OVER w AS seg_lifestage
FROM hist
WINDOW w AS (PARTITION BY household_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH sm AS ({HOUSEHOLD_SEGMENT_MONTHS_SQL}),
steps AS (
  SELECT month, coalesce(seg_style, 'Aucun') AS to_style,
         lag(coalesce(seg_style, 'Aucun')) OVER (PARTITION BY household_id ORDER BY month) AS from_style
  FROM sm
)
SELECT month, from_style, to_style, count(*) AS households FROM steps WHERE from_style IS NOT NULL GROUP BY 1, 2, 3
"""

SEGMENT_VALIDITY_INTERVALS_SQL = f"""
WITH sm AS ({HOUSEHOLD_SEGMENT_MONTHS_SQL}),
s AS (
  SELECT household_id, month, coalesce(seg_style, 'Aucun') AS style,
         lag(coalesce(seg_style, 'Aucun')) OVER (PARTITION BY household_id ORDER BY month) AS prev_style,
         lead(month) OVER (PARTITION BY household_id ORDER BY month) AS next_month,
         lead(coalesce(seg_style, 'Aucun')) OVER (PARTITION BY household_id ORDER BY month) AS next_style
  FROM sm
),
r AS (
  SELECT *, sum(CASE WHEN prev_style IS NULL OR prev_style <> style THEN 1 ELSE 0 END)
             OVER (PARTITION BY household_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
)
SELECT household_id, min(style) AS seg_style, min(month) AS valid_from,
       CAST(max(CASE WHEN next_style IS NULL OR next_style <> style THEN next_month END) - INTERVAL 1 DAY AS DATE)
         AS valid_to, count(*) AS months
FROM r GROUP BY household_id, run
"""

SEGMENT_SNAPSHOT_GAPS_SQL = f"""
WITH h AS (
  SELECT CAST(householdId AS BIGINT) AS household_id, min(monthUpdatedate) AS first_month,
         max(monthUpdatedate) AS last_month, count(DISTINCT monthUpdatedate) AS months_present
  FROM household_segments WHERE monthUpdatedate >= {d(DEFAULT_RULES.segments_since)} GROUP BY 1
)
SELECT household_id, first_month, last_month, months_present,
       CAST(date_diff('month', first_month, last_month) + 1 - months_present AS BIGINT) AS months_missing
FROM h WHERE date_diff('month', first_month, last_month) + 1 - months_present > 0
"""

_E = LAST_MONTH_END
ACTIVE_HOUSEHOLDS_SQL = f"""
WITH card_hh AS ({CARD_HOUSEHOLDS_SQL})
SELECT DISTINCT household_id FROM card_hh
WHERE card_key IN (
  SELECT loyaltyCardKey FROM sale_receipts
  WHERE cardFlag <> '0' AND trxSalesFlag = '1'
    AND creationDate BETWEEN {d(add_years(_E, -1) + timedelta(days=1))} AND {d(_E)}
)
"""

CLUB_MEMBERS_SQL = f"""
WITH card_hh AS ({CARD_HOUSEHOLDS_SQL}),
active AS ({ACTIVE_HOUSEHOLDS_SQL}),
live AS (
  SELECT loyaltyCardKey, CAST(creationDatetime AS DATE) AS created FROM account_clubs
  WHERE (deletionDatetime IS NULL OR CAST(deletionDatetime AS DATE) = DATE '9999-12-31')
    AND clubName NOT IN ('CLUB_BEBE', 'CLUB_PETFOOD')
    AND CAST(creationDatetime AS DATE) BETWEEN {d(DEFAULT_RULES.club_since)} AND {d(_E)}
)
SELECT h.household_id, CAST(date_trunc('month', min(l.created)) AS DATE) AS enrol_month
FROM live l JOIN card_hh h ON l.loyaltyCardKey = h.card_key
WHERE h.household_id IN (SELECT household_id FROM active)
GROUP BY 1
"""

CLUB_MEMBERSHIP_COUNTS_SQL = """
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) t(m)
)
SELECT e.month_end, c.clubName AS club, count(*) AS memberships, count(DISTINCT c.loyaltyCardKey) AS cards
FROM ends e JOIN account_clubs c
  ON CAST(c.creationDatetime AS DATE) <= e.month_end
 AND (c.deletionDatetime IS NULL OR CAST(c.deletionDatetime AS DATE) > e.month_end)
GROUP BY 1, 2
"""

PASS_HOLDERS_SQL = """
SELECT loy_card_key AS card_key, max(crea_dt) AS latest_date, 1 AS is_pass FROM pass_cards GROUP BY 1
"""

PASS_RENEWALS_SQL = """
SELECT loy_card_key AS card_key, count(DISTINCT crea_dt) AS passes, min(crea_dt) AS first_date,
       max(crea_dt) AS latest_date, list_sort(list_distinct(list(crea_dt))) AS dates
FROM pass_cards GROUP BY 1 HAVING count(DISTINCT crea_dt) >= 2
"""

CARD_HOUSEHOLD_CONFLICTS_SQL = f"""
WITH card_hh AS ({CARD_HOUSEHOLDS_SQL})
SELECT card_key, count(DISTINCT household_id) AS households,
       list_sort(list_distinct(list(household_id))) AS household_ids, count(DISTINCT account_key) AS accounts
FROM card_hh GROUP BY 1 HAVING count(DISTINCT household_id) >= 2
"""

STORE_GLN_CONFLICTS_SQL = f"""
WITH s AS ({STORE_DIMENSION_SQL})
SELECT gln, count(*) AS store_rows, count(DISTINCT location_key) AS locations,
       coalesce(list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))), []) AS regions
FROM s WHERE gln IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

STORE_NAMESAKES_SQL = f"""
WITH s AS ({STORE_DIMENSION_SQL})
SELECT store_format, region, store, count(DISTINCT location_key) AS locations,
       list_sort(list_distinct(list(location_key))) AS location_keys
FROM s GROUP BY 1, 2, 3 HAVING count(DISTINCT location_key) >= 2
"""

ACTIVITY_INTERVAL_OVERLAPS_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (
    ORDER BY chainTypeKey, departmentKey, beginDate, endDate, peripheralActivityFlag NULLS LAST) AS rid
  FROM (SELECT DISTINCT * FROM peripheral_activities)
)
SELECT x.chainTypeKey AS chain, x.departmentKey AS department,
       x.beginDate AS begin_a, x.endDate AS end_a, x.peripheralActivityFlag AS flag_a,
       y.beginDate AS begin_b, y.endDate AS end_b, y.peripheralActivityFlag AS flag_b,
       CAST(date_diff('day', greatest(x.beginDate, y.beginDate), least(x.endDate, y.endDate)) + 1 AS INTEGER)
         AS overlap_days
FROM a x JOIN a y
  ON x.chainTypeKey = y.chainTypeKey AND x.departmentKey = y.departmentKey AND x.rid < y.rid
 AND x.beginDate <= y.endDate AND y.beginDate <= x.endDate
"""
