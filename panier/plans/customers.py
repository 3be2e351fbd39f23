"""Jobs of the customer views, with the reference SQL of those whose result
can be stated exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import add_years, month_first
from ..operators import customers as ops
from .context import DEFAULT_AS_OF, LoyaltyRun
from .dimensions import (
    ACTIVE_HOUSEHOLDS_SQL,
    APP_ACTIVE_MONTHS_SQL,
    CARD_HOUSEHOLDS_SQL,
    CLUB_MEMBERS_SQL,
    HOUSEHOLD_SEGMENT_MONTHS_SQL,
    PASS_HOLDERS_SQL,
    SUBSCRIPTION_PERIODS_SQL,
)
from .sqltext import d, sql_ratio
from .tickets import TICKET_FACTS_SQL


def household_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per household for choosing whom a campaign addresses."""
    run = LoyaltyRun(spark, tables_dir)
    members = run.club_members, run.pass_holders, run.app_active_months, run.subscription_periods
    return ops.household_profile(run.card_households, run.staged_facts(end=run.as_of), *members, run.segment_months, run.as_of, run.rules)


def club_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether club members spend more after joining than others do."""
    run = LoyaltyRun(spark, tables_dir)
    return ops.club_uplift(run.ticket_facts(end=run.as_of), run.active_households, run.club_members, run.as_of, rules=run.rules)


def store_household_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stores draw on the same households."""
    return ops.store_household_overlap(LoyaltyRun(spark, tables_dir).ticket_facts())


_T = d(DEFAULT_AS_OF)
_MONTH = d(month_first(DEFAULT_AS_OF))


def _main_sql(column: str) -> str:
    return f"""SELECT household_id, {column} FROM recent GROUP BY household_id, {column}
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY coalesce(sum(revenue), 0) DESC, {column}) = 1"""


HOUSEHOLD_PROFILE_SQL = f"""
WITH cards AS ({CARD_HOUSEHOLDS_SQL}),
tf AS (SELECT * FROM ({TICKET_FACTS_SQL}) WHERE household_id IS NOT NULL AND channel <> '6- AUTRES' AND day <= {_T}),
recent AS (SELECT * FROM tf WHERE day > {d(add_years(DEFAULT_AS_OF, -1))}),
lasts AS (SELECT household_id, max(day) AS last_day FROM tf GROUP BY 1),
years AS (SELECT household_id, count(DISTINCT ticket_id) AS tickets, sum(revenue) AS revenue FROM recent GROUP BY 1),
channels AS ({_main_sql('channel')}),
stores AS ({_main_sql('store_gln')}),
clubs AS ({CLUB_MEMBERS_SQL}),
passes AS ({PASS_HOLDERS_SQL}),
subs AS ({SUBSCRIPTION_PERIODS_SQL}),
app AS (SELECT household_id, max(month) AS month FROM ({APP_ACTIVE_MONTHS_SQL}) WHERE month <= {_T} GROUP BY 1),
segs AS (
  SELECT * FROM ({HOUSEHOLD_SEGMENT_MONTHS_SQL}) WHERE month <= {_T}
  QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY month DESC) = 1
),
h AS (SELECT household_id, count(DISTINCT card_key) AS cards FROM cards GROUP BY 1)
SELECT h.household_id, cards, last_day, coalesce(tickets, 0) AS tickets, CAST(coalesce(revenue, 0) AS DECIMAL(28,4)) AS revenue,
  channel AS main_channel, store_gln AS main_store_gln, enrol_month AS club_since,
  CAST(h.household_id IN (SELECT household_id FROM cards JOIN passes USING (card_key) WHERE latest_date <= {_T}) AS INTEGER) AS is_pass,
  app.month AS last_app_month,
  CAST(EXISTS (SELECT 1 FROM subs s WHERE s.household_id = h.household_id AND {_MONTH} BETWEEN start_date AND end_date) AS INTEGER) AS is_subscriber,
  coalesce(seg_style, 'Aucun') AS seg_style, coalesce(seg_lifestage, 'Aucun') AS seg_lifestage, coalesce(seg_rhythm, 'Aucun') AS seg_rhythm
FROM h LEFT JOIN lasts USING (household_id) LEFT JOIN years USING (household_id) LEFT JOIN channels USING (household_id)
LEFT JOIN stores USING (household_id) LEFT JOIN clubs USING (household_id) LEFT JOIN app USING (household_id)
LEFT JOIN segs ON segs.household_id = CAST(h.household_id AS BIGINT)
"""

CLUB_UPLIFT_SQL = f"""
WITH tf AS (
  SELECT household_id, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(revenue, 0) AS revenue FROM ({TICKET_FACTS_SQL})
  WHERE household_id IN ({ACTIVE_HOUSEHOLDS_SQL}) AND channel <> '6- AUTRES' AND day < {_MONTH}
),
m AS (
  SELECT DISTINCT month AS m FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM tf)
  WHERE month - INTERVAL 6 MONTH >= (SELECT min(month) FROM tf) AND month + INTERVAL 5 MONTH <= (SELECT max(month) FROM tf)
),
s AS (
  SELECT m, household_id, sum(revenue) FILTER (WHERE month < m) AS before, coalesce(sum(revenue) FILTER (WHERE month >= m), 0) AS after
  FROM tf JOIN m ON month >= m - INTERVAL 6 MONTH AND month < m + INTERVAL 6 MONTH
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE month < m) > 0
),
c AS (
  SELECT s.*, coalesce(enrol_month = m, false) AS member FROM s LEFT JOIN ({CLUB_MEMBERS_SQL}) USING (household_id)
  WHERE enrol_month IS NULL OR enrol_month = m OR enrol_month >= m + INTERVAL 6 MONTH
),
p AS (
  SELECT *, 1 + (5 * (row_number() OVER (PARTITION BY m ORDER BY before, household_id) - 1)) // count(*) OVER (PARTITION BY m) AS band FROM c
),
b AS (
  SELECT CAST(m AS DATE) AS enrol_month, CAST(band AS INTEGER) AS band, count(*) FILTER (WHERE member) AS members, count(*) FILTER (WHERE NOT member) AS controls,
    CAST(coalesce(sum(before) FILTER (WHERE member), 0) AS DECIMAL(28,4)) AS members_before,
    CAST(coalesce(sum(after) FILTER (WHERE member), 0) AS DECIMAL(28,4)) AS members_after,
    CAST(coalesce(sum(before) FILTER (WHERE NOT member), 0) AS DECIMAL(28,4)) AS controls_before,
    CAST(coalesce(sum(after) FILTER (WHERE NOT member), 0) AS DECIMAL(28,4)) AS controls_after
  FROM p GROUP BY 1, 2
)
SELECT *, {sql_ratio('(members_after - members_before) * controls - (controls_after - controls_before) * members', 'members * controls', 2, precision=28)} AS uplift
FROM b WHERE members > 0
"""
