"""Jobs of the sales analyses, with the reference SQL of those whose result
can be stated exactly."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import add_years, month_first, month_last
from ..operators import analytics as ops
from .context import DEFAULT_AS_OF, LoyaltyRun
from .dimensions import CLUB_MEMBERS_SQL
from .report import ENRICH_TICKETS_SQL
from .sqltext import d, sql_ratio, sql_ratio_or_zero
from .tickets import CORE_SALE_LINES_SQL, TICKET_FACTS_SQL


def monthly_region_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This year's months by region against the same month last year."""
    run = LoyaltyRun(spark, tables_dir)
    facts = run.ticket_facts(date(run.as_of.year - 1, 1, 1), month_last(run.as_of))
    return ops.monthly_region_kpis(facts, run.as_of)


def store_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and tickets from store up to the whole group."""
    return ops.store_revenue_rollup(LoyaltyRun(spark, tables_dir).ticket_facts())


def household_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's shopping per month."""
    return ops.household_monthly_spend(LoyaltyRun(spark, tables_dir).ticket_facts())


def visit_frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households by yearly visit count."""
    return ops.visit_frequency_distribution(LoyaltyRun(spark, tables_dir).ticket_facts())


def top_growth_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten fastest-growing stores of each channel, year to date."""
    run = LoyaltyRun(spark, tables_dir)
    facts = run.ticket_facts(date(run.as_of.year - 1, 1, 1), run.as_of)
    return ops.top_growth_stores(facts, run.as_of)


def own_brand_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own-brand and food shares per department and month."""
    return ops.own_brand_share_by_department(LoyaltyRun(spark, tables_dir).core_sale_lines())


def returns_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned goods per store and month."""
    return ops.returns_by_store_month(LoyaltyRun(spark, tables_dir).core_sale_lines())


def reward_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward amounts and rates per channel and month."""
    return ops.reward_rate_by_channel(LoyaltyRun(spark, tables_dir).ticket_facts())


def multi_store_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households shopping in several stores of a region."""
    return ops.multi_store_households(LoyaltyRun(spark, tables_dir).ticket_facts())


def club_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club members followed by enrolment month."""
    run = LoyaltyRun(spark, tables_dir)
    return ops.club_cohort_revenue(run.ticket_facts(), run.club_members)


def subscriber_spend_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend of subscribers against other card holders."""
    return ops.subscriber_spend_comparison(LoyaltyRun(spark, tables_dir).enriched())


def household_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households active in the previous rolling year but not the current one."""
    run = LoyaltyRun(spark, tables_dir)
    return ops.household_churn(run.ticket_facts(add_years(run.as_of, -2), run.as_of), run.as_of)


def household_first_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's first ticket and total tickets."""
    return ops.household_first_visit(LoyaltyRun(spark, tables_dir).ticket_facts())


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of last year's households."""
    run = LoyaltyRun(spark, tables_dir)
    return ops.rfm_scores(run.ticket_facts(add_years(run.as_of, -1), run.as_of), run.as_of)


def app_user_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of card-holder revenue and households from app users."""
    return ops.app_user_revenue_share(LoyaltyRun(spark, tables_dir).enriched())


def program_overlap_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households by club, app and subscription combination."""
    return ops.program_overlap_monthly(LoyaltyRun(spark, tables_dir).enriched())


def approx_households_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated households and exact tickets per store and month."""
    return ops.approx_households_by_store_month(LoyaltyRun(spark, tables_dir).ticket_facts())


def basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ticket value percentiles per channel and month."""
    return ops.basket_value_quantiles(LoyaltyRun(spark, tables_dir).ticket_facts())


def approx_top_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most sold barcodes per month."""
    return ops.top_barcodes(LoyaltyRun(spark, tables_dir).core_sale_lines())


# ---------------------------------------------------------------------------
# Reference SQL.

_T = DEFAULT_AS_OF
_Y = date(_T.year, 1, 1)
_M = month_first(_T)

MONTHLY_REGION_KPIS_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
f AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS m FROM tf
  WHERE household_id IS NOT NULL AND channel <> '6- AUTRES'
),
cy AS (
  SELECT m AS month, region, sum(revenue) AS rev, count(DISTINCT ticket_id) AS t, count(DISTINCT household_id) AS h
  FROM f WHERE m BETWEEN {d(_Y)} AND {d(_M)} GROUP BY 1, 2
),
py AS (
  SELECT CAST(m + INTERVAL 1 YEAR AS DATE) AS month, region, sum(revenue) AS rev,
         count(DISTINCT ticket_id) AS t, count(DISTINCT household_id) AS h
  FROM f WHERE m BETWEEN {d(add_years(_Y, -1))} AND {d(add_years(_M, -1))} GROUP BY 1, 2
),
j AS (
  SELECT coalesce(cy.month, py.month) AS month, coalesce(cy.region, py.region) AS region,
    cy.rev AS rev_cy, py.rev AS rev_py,
    CAST(coalesce(round(cy.rev), 0) AS BIGINT) AS revenue_cy, CAST(coalesce(round(py.rev), 0) AS BIGINT) AS revenue_py,
    coalesce(cy.t, 0) AS tickets_cy, coalesce(py.t, 0) AS tickets_py,
    coalesce(cy.h, 0) AS households_cy, coalesce(py.h, 0) AS households_py
  FROM cy FULL JOIN py ON cy.month = py.month AND cy.region IS NOT DISTINCT FROM py.region
),
k AS (
  SELECT *, {sql_ratio_or_zero('tickets_cy', 'households_cy')} AS frequency_cy,
    {sql_ratio_or_zero('tickets_py', 'households_py')} AS frequency_py,
    {sql_ratio_or_zero('coalesce(rev_cy, 0)', 'tickets_cy', precision=12)} AS basket_cy,
    {sql_ratio_or_zero('coalesce(rev_py, 0)', 'tickets_py', precision=12)} AS basket_py
  FROM j
)
SELECT month, region, revenue_cy, revenue_py, tickets_cy, tickets_py, households_cy, households_py,
  frequency_cy, frequency_py, basket_cy, basket_py,
  {sql_ratio_or_zero('revenue_cy - revenue_py', 'revenue_py')} AS revenue_yoy,
  {sql_ratio_or_zero('households_cy - households_py', 'households_py')} AS households_yoy,
  {sql_ratio_or_zero('frequency_cy - frequency_py', 'frequency_py')} AS frequency_yoy,
  {sql_ratio_or_zero('basket_cy - basket_py', 'basket_py')} AS basket_yoy
FROM k
"""

STORE_REVENUE_ROLLUP_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
f AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM tf)
SELECT month,
  CAST(CASE WHEN grouping(store) = 0 THEN 3 WHEN grouping(region) = 0 THEN 2 WHEN grouping(channel) = 0 THEN 1 ELSE 0 END
       AS INTEGER) AS level,
  CASE WHEN grouping(channel) = 1 THEN '0- GROUPE' ELSE coalesce(channel, 'INCONNU') END AS channel,
  CASE WHEN grouping(region) = 1 THEN 'TOUTES' ELSE coalesce(region, 'INCONNU') END AS region,
  CASE WHEN grouping(store) = 1 THEN 'TOUS' ELSE coalesce(store, 'INCONNU') END AS store,
  count(DISTINCT ticket_id) AS tickets_all,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue_all,
  count(DISTINCT ticket_id) FILTER (WHERE household_id IS NOT NULL) AS card_tickets,
  CAST(coalesce(sum(revenue) FILTER (WHERE household_id IS NOT NULL), 0) AS DECIMAL(28,4)) AS card_revenue
FROM f
GROUP BY GROUPING SETS ((month), (month, channel), (month, channel, region), (month, channel, region, store))
"""

HOUSEHOLD_MONTHLY_SPEND_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL})
SELECT household_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT ticket_id) AS tickets,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue, CAST(coalesce(sum(units), 0) AS DECIMAL(28,4)) AS units,
  count(DISTINCT store_gln) AS stores, list_sort(list_distinct(list(channel))) AS channels,
  min(day) AS first_day, max(day) AS last_day
FROM tf WHERE household_id IS NOT NULL GROUP BY 1, 2
"""

VISIT_FREQUENCY_DISTRIBUTION_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
h AS (
  SELECT CAST(year(day) AS INTEGER) AS year, household_id, count(DISTINCT ticket_id) AS visits, sum(revenue) AS rev
  FROM tf WHERE household_id IS NOT NULL AND channel <> '6- AUTRES' GROUP BY 1, 2
)
SELECT year, visits, count(*) AS households, CAST(sum(rev) AS DECIMAL(28,4)) AS revenue FROM h GROUP BY 1, 2
"""

TOP_GROWTH_STORES_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
s AS (
  SELECT channel, store, region,
    CAST(sum(revenue) FILTER (WHERE day BETWEEN {d(_Y)} AND {d(_T)}) AS DECIMAL(28,4)) AS revenue_cy,
    CAST(sum(revenue) FILTER (WHERE day BETWEEN {d(add_years(_Y, -1))} AND {d(add_years(_T, -1))}) AS DECIMAL(28,4))
      AS revenue_py
  FROM tf WHERE channel <> '6- AUTRES' GROUP BY 1, 2, 3
),
g AS (
  SELECT *, {sql_ratio('coalesce(revenue_cy, 0) - revenue_py', 'revenue_py', 4, precision=20)} AS growth
  FROM s WHERE revenue_py > 0
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY growth DESC, revenue_cy DESC NULLS LAST,
                                     store ASC NULLS LAST, region ASC NULLS LAST) AS INTEGER) AS rank
  FROM g
)
SELECT channel, rank, store, region, revenue_cy, revenue_py, growth FROM r WHERE rank <= 10
"""

OWN_BRAND_SHARE_BY_DEPARTMENT_SQL = f"""
WITH l AS ({CORE_SALE_LINES_SQL}),
a AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, department,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS revenue,
    CAST(coalesce(sum(amount) FILTER (WHERE is_own), 0) AS DECIMAL(28,4)) AS own_revenue,
    CAST(coalesce(sum(amount) FILTER (WHERE is_food), 0) AS DECIMAL(28,4)) AS food_revenue,
    CAST(coalesce(sum(amount) FILTER (WHERE is_own AND is_food), 0) AS DECIMAL(28,4)) AS own_food_revenue
  FROM l GROUP BY 1, 2
)
SELECT *, {sql_ratio('own_revenue', 'revenue', 4)} AS own_share,
  {sql_ratio('own_food_revenue', 'food_revenue', 4)} AS own_food_share
FROM a
"""

RETURNS_BY_STORE_MONTH_SQL = f"""
WITH l AS ({CORE_SALE_LINES_SQL}),
a AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, channel, store, region, count(*) AS lines,
    count(*) FILTER (WHERE amount < 0) AS return_lines,
    CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,4)) AS return_amount,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS revenue
  FROM l GROUP BY 1, 2, 3, 4
)
SELECT *, {sql_ratio('-return_amount', 'revenue - return_amount', 4)} AS return_rate FROM a
"""

REWARD_RATE_BY_CHANNEL_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
a AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, channel,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
    CAST(coalesce(sum(reward_now), 0) AS DECIMAL(28,4)) AS reward_now,
    CAST(coalesce(sum(reward_deferred), 0) AS DECIMAL(28,4)) AS reward_deferred,
    CAST(coalesce(sum(revenue) FILTER (WHERE household_id IS NOT NULL), 0) AS DECIMAL(28,4)) AS card_revenue,
    CAST(coalesce(sum(reward_deferred) FILTER (WHERE household_id IS NOT NULL), 0) AS DECIMAL(28,4))
      AS card_reward_deferred
  FROM tf GROUP BY 1, 2
)
SELECT *, {sql_ratio('reward_now', 'revenue', 4)} AS immediate_rate,
  {sql_ratio('card_reward_deferred', 'card_revenue', 4)} AS deferred_rate
FROM a
"""

MULTI_STORE_HOUSEHOLDS_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
h AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, region, household_id, count(DISTINCT store_gln) AS stores
  FROM tf WHERE household_id IS NOT NULL GROUP BY 1, 2, 3
),
a AS (SELECT month, region, count(*) AS households, count(*) FILTER (WHERE stores >= 2) AS multi_store FROM h GROUP BY 1, 2)
SELECT *, {sql_ratio_or_zero('multi_store', 'households', 4)} AS share FROM a
"""

CLUB_COHORT_REVENUE_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
clubs AS ({CLUB_MEMBERS_SQL}),
sizes AS (SELECT enrol_month, count(*) AS cohort_size FROM clubs GROUP BY 1),
j AS (
  SELECT c.enrol_month, CAST(date_diff('month', c.enrol_month, CAST(date_trunc('month', tf.day) AS DATE)) AS INTEGER)
           AS months_since, tf.*
  FROM tf JOIN clubs c ON tf.household_id = c.household_id
  WHERE CAST(date_trunc('month', tf.day) AS DATE) >= c.enrol_month
)
SELECT j.enrol_month, months_since, s.cohort_size, count(DISTINCT household_id) AS households,
  count(DISTINCT ticket_id) AS tickets, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
FROM j JOIN sizes s USING (enrol_month) GROUP BY 1, 2, 3
"""

SUBSCRIBER_SPEND_COMPARISON_SQL = f"""
WITH en AS ({ENRICH_TICKETS_SQL}),
a AS (
  SELECT month, is_subscriber, count(DISTINCT household_id) AS households, count(DISTINCT ticket_id) AS tickets,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
  FROM en WHERE household_id IS NOT NULL AND channel <> '6- AUTRES' GROUP BY 1, 2
)
SELECT *, {sql_ratio('revenue', 'households', 2, precision=14)} AS spend,
  {sql_ratio('tickets', 'households', 2)} AS frequency
FROM a
"""

_prior_lo = add_years(_T, -2) + timedelta(days=1)
_prior_hi = add_years(_T, -1)

HOUSEHOLD_CHURN_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
f AS (SELECT * FROM tf WHERE household_id IS NOT NULL AND channel <> '6- AUTRES'),
prior AS (
  SELECT household_id, max(day) AS last_day, count(DISTINCT ticket_id) AS prior_tickets,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS prior_revenue
  FROM f WHERE day BETWEEN {d(_prior_lo)} AND {d(_prior_hi)} GROUP BY 1
)
SELECT * FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.household_id = p.household_id AND f.day > {d(_prior_hi)} AND f.day <= {d(_T)})
"""

HOUSEHOLD_FIRST_VISIT_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
f AS (SELECT * FROM tf WHERE household_id IS NOT NULL),
firsts AS (
  SELECT household_id, day AS first_day, ticket_id AS first_ticket, store AS first_store, region AS first_region,
         channel AS first_channel
  FROM f
  QUALIFY row_number() OVER (PARTITION BY household_id
                             ORDER BY day, ticket_id, store NULLS LAST, region NULLS LAST, channel) = 1
)
SELECT firsts.*, t.tickets FROM firsts
JOIN (SELECT household_id, count(DISTINCT ticket_id) AS tickets FROM f GROUP BY 1) t USING (household_id)
"""

_rfm_lo = add_years(_T, -1) + timedelta(days=1)

RFM_SCORES_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
h AS (
  SELECT household_id, CAST(date_diff('day', max(day), {d(_T)}) AS INTEGER) AS recency_days,
    count(DISTINCT ticket_id) AS frequency, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS monetary
  FROM tf WHERE household_id IS NOT NULL AND day BETWEEN {d(_rfm_lo)} AND {d(_T)} GROUP BY 1
),
p AS (
  SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days DESC, household_id) AS pr,
    row_number() OVER (ORDER BY frequency, household_id) AS pf,
    row_number() OVER (ORDER BY monetary, household_id) AS pm
  FROM h
)
SELECT household_id, recency_days, frequency, monetary,
  CAST(1 + (5 * (pr - 1)) // n AS INTEGER) AS r_score,
  CAST(1 + (5 * (pf - 1)) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * (pm - 1)) // n AS INTEGER) AS m_score
FROM p
"""

APP_USER_REVENUE_SHARE_SQL = f"""
WITH en AS ({ENRICH_TICKETS_SQL}),
a AS (
  SELECT month, channel, count(DISTINCT household_id) AS households,
    count(DISTINCT household_id) FILTER (WHERE is_app = 1) AS app_households,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE is_app = 1), 0) AS DECIMAL(28,4)) AS app_revenue
  FROM en WHERE household_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, {sql_ratio('app_revenue', 'revenue', 4)} AS revenue_share,
  {sql_ratio('app_households', 'households', 4)} AS household_share
FROM a
"""

PROGRAM_OVERLAP_MONTHLY_SQL = f"""
WITH en AS ({ENRICH_TICKETS_SQL})
SELECT month, is_club, is_app, is_subscriber, count(DISTINCT household_id) AS households,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
FROM en WHERE household_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

APPROX_TOP_BARCODES_SQL = f"""
WITH l AS ({CORE_SALE_LINES_SQL}),
c AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, barcode, count(*) AS lines_estimate
  FROM l WHERE barcode IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY lines_estimate DESC, barcode) AS INTEGER) AS rank FROM c
)
SELECT month, rank, barcode, lines_estimate FROM r WHERE rank <= 20
"""
