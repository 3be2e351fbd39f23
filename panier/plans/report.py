"""Jobs of the report layer: enriched tickets, monthly cells, the cube and
the year-over-year report of the commercial equation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import add_years, month_first
from ..functions.rules import ATTRIBUTE_COLUMNS, CELL_MEASURES
from ..operators import cells as cells_ops
from ..operators import cube as cube_ops
from ..operators import cube_analysis
from ..operators import report as report_ops
from .context import DEFAULT_AS_OF, LoyaltyRun
from .dimensions import (
    APP_ACTIVE_MONTHS_SQL,
    CLUB_MEMBERS_SQL,
    HOUSEHOLD_SEGMENT_MONTHS_SQL,
    PASS_HOLDERS_SQL,
    SUBSCRIPTION_PERIODS_SQL,
)
from .sqltext import d, sql_ratio
from ..sources.sinks import stage
from .warehouse import publish
from .tickets import TICKET_FACTS_SQL


CLUSTER = ["channel", "region", "store"]


def enrich_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket facts over all days with membership flags and segments."""
    return LoyaltyRun(spark, tables_dir).enriched()


def monthly_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cells over the default two-year range, written as the cells
    table partitioned by month and clustered by channel, region and store."""
    return publish(LoyaltyRun(spark, tables_dir).monthly_cells(), "monthly_cells", ["month"], CLUSTER)


def customer_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report names of the attribute values found in the monthly cells."""
    return cells_ops.customer_label(LoyaltyRun(spark, tables_dir).monthly_cells())


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact cube over periods, geographic levels and customer groups."""
    run = LoyaltyRun(spark, tables_dir)
    cube = cube_ops.sales_cube(stage(run.monthly_cells(), "cells"), run.as_of)
    return publish(cube, "sales_cube", ["ref_date"], CLUSTER)


def cube_subtotal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cube table and checks the subtotals it then holds."""
    return cube_analysis.cube_subtotal_check(sales_cube(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed each group's revenue: households, visits or baskets."""
    run = LoyaltyRun(spark, tables_dir)
    return cube_analysis.revenue_change_drivers(cube_ops.sales_cube(stage(run.monthly_cells(), "cells"), run.as_of), run.as_of)


def household_sketch_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube whose household counts merge one HLL sketch per cell."""
    run = LoyaltyRun(spark, tables_dir)
    cells = publish(run.monthly_cells(households="sketch"), "monthly_cell_sketches", ["month"], CLUSTER)
    return cube_ops.household_sketch_cube(cells, run.as_of)


def commercial_equation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 87-column year-over-year report, computed without writing tables."""
    run = LoyaltyRun(spark, tables_dir)
    cells = stage(run.monthly_cells(), "cells")
    return report_ops.report(cube_ops.sales_cube(cells, run.as_of), run.as_of)


def reference_compat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the original computation's defects reproduced:
    allocated sums over household ids, anonymous-only cells lost, own-brand
    food units repeating food units, life stages and one rhythm unlabelled,
    real NULL geography shown as subtotals, and all earlier years merged
    into the prior year."""
    run = LoyaltyRun(spark, tables_dir)
    cells = stage(run.monthly_cells(compat=True), "cells")
    return report_ops.report(cube_ops.compat_cube(cells, run.as_of), run.as_of, compat=True)


# ---------------------------------------------------------------------------
# Reference SQL.

AS_OF = DEFAULT_AS_OF

ENRICH_TICKETS_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
clubs AS ({CLUB_MEMBERS_SQL}),
passes AS ({PASS_HOLDERS_SQL}),
app AS ({APP_ACTIVE_MONTHS_SQL}),
subs AS ({SUBSCRIPTION_PERIODS_SQL}),
segs AS ({HOUSEHOLD_SEGMENT_MONTHS_SQL}),
t AS (SELECT tf.*, CAST(date_trunc('month', day) AS DATE) AS month FROM tf)
SELECT t.ticket_id, t.day, t.month, t.household_id, t.card_key, t.channel, t.store, t.region, t.store_gln, t.till,
  t.till_trx_id, t.revenue, t.units, t.revenue_own, t.units_own, t.revenue_food, t.units_food,
  t.revenue_food_own, t.units_food_own, t.reward_now, t.reward_deferred,
  CASE WHEN EXISTS (SELECT 1 FROM clubs c WHERE c.household_id = t.household_id AND c.enrol_month <= t.month)
       THEN 1 ELSE 0 END AS is_club,
  CASE WHEN EXISTS (SELECT 1 FROM passes p WHERE p.card_key = t.card_key AND p.latest_date <= t.day)
       THEN 1 ELSE 0 END AS is_pass,
  CASE WHEN EXISTS (SELECT 1 FROM app a WHERE a.household_id = t.household_id AND a.month = t.month)
       THEN 1 ELSE 0 END AS is_app,
  CASE WHEN EXISTS (SELECT 1 FROM subs s WHERE s.household_id = t.household_id
                    AND s.start_date <= t.month AND t.month <= s.end_date) THEN 1 ELSE 0 END AS is_subscriber,
  coalesce(g.seg_style, 'Aucun') AS seg_style,
  coalesce(g.seg_lifestage, 'Aucun') AS seg_lifestage,
  coalesce(g.seg_rhythm, 'Aucun') AS seg_rhythm,
  CASE WHEN g.seg_mix = 'Mixeur' THEN 1 ELSE 0 END AS seg_mix,
  CASE WHEN g.seg_mix_online = 'Mixeur' THEN 1 ELSE 0 END AS seg_mix_online
FROM t LEFT JOIN segs g ON g.household_id = CAST(t.household_id AS BIGINT) AND g.month = t.month
"""

CELL_RANGE = (month_first(add_years(AS_OF, -2)), AS_OF)

_card_sums = ",\n  ".join(
    f"CAST(coalesce(sum({m}) FILTER (WHERE household_id IS NOT NULL), 0) AS DECIMAL(28,4)) AS {m}"
    for m in cells_ops.CARD_MEASURES
)

def monthly_cells_sql(ranges) -> str:
    """Reference SQL of the monthly cells over inclusive day ranges."""
    in_range = " OR ".join(f"day BETWEEN {d(lo)} AND {d(hi)}" for lo, hi in ranges)
    return f"""
WITH en AS ({ENRICH_TICKETS_SQL})
SELECT month, channel, store, region, {', '.join(ATTRIBUTE_COLUMNS)},
  count(DISTINCT ticket_id) AS tickets_all,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue_all,
  coalesce(list_sort(list_distinct(list(CAST(household_id AS BIGINT)) FILTER (WHERE household_id IS NOT NULL))),
           CAST([] AS BIGINT[])) AS household_ids,
  count(DISTINCT ticket_id) FILTER (WHERE household_id IS NOT NULL) AS tickets,
  {_card_sums}
FROM en
WHERE ({in_range}) AND channel <> '6- AUTRES'
GROUP BY ALL
"""


MONTHLY_CELLS_SQL = monthly_cells_sql([CELL_RANGE])

_label_cases = {
    "is_club": "CASE WHEN is_club = 1 THEN 'Prime' END",
    "is_app": "CASE WHEN is_app = 1 THEN 'AppUser' END",
    "is_subscriber": "CASE WHEN is_subscriber = 1 THEN 'Abonnes' END",
    "is_pass": "CASE WHEN is_pass = 1 THEN 'Pass' END",
    "seg_style": "'Consostyle-' || CASE WHEN seg_style = 'Bons plans' THEN 'BonPlans' ELSE seg_style END",
    "seg_lifestage": "'Lifestage-' || regexp_replace(seg_lifestage, '^[0-9]\\. ', '')",
    "seg_rhythm": "'Struct-' || seg_rhythm",
    "seg_mix": "CASE WHEN seg_mix = 1 THEN 'Mixeur-Oui' WHEN seg_mix = 0 THEN 'Mixeur-Non' END",
    "seg_mix_online": "CASE WHEN seg_mix_online = 1 THEN 'Mixeur-Ecom-Oui' WHEN seg_mix_online = 0 THEN 'Mixeur-Ecom-Non' END",
}

CUSTOMER_LABEL_SQL = (
    f"WITH cells AS ({MONTHLY_CELLS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{a}' AS axis, CAST({a} AS VARCHAR) AS value, {_label_cases[a]} AS customer "
        f"FROM cells WHERE ({_label_cases[a]}) IS NOT NULL"
        for a in ATTRIBUTE_COLUMNS
    )
    + "\nUNION ALL\nSELECT 'none', NULL, 'TOUS'"
)

_T = AS_OF
_Y = date(_T.year, 1, 1)
_Y1 = add_years(_Y, -1)
_T1 = add_years(_T, -1)
_T2 = add_years(_T, -2)
_R12_PRIOR_END = add_years(_T - timedelta(days=1), -1)

PERIODS_SQL = f"""
SELECT c.*, 'M-' || strftime(month, '%m') AS period, month AS ref_date FROM cells c
UNION ALL
SELECT c.*, 'CAD', CASE WHEN month BETWEEN {d(_Y)} AND {d(_T)} THEN {d(_Y)} ELSE {d(_Y1)} END FROM cells c
WHERE month BETWEEN {d(_Y)} AND {d(_T)} OR month BETWEEN {d(_Y1)} AND {d(_T1)}
UNION ALL
SELECT c.*, 'CAM', CASE WHEN month BETWEEN {d(_T1)} AND {d(_T)} THEN {d(_Y)} ELSE {d(_Y1)} END FROM cells c
WHERE month BETWEEN {d(_T1)} AND {d(_T)} OR month BETWEEN {d(_T2)} AND {d(_R12_PRIOR_END)}
"""

_geo_sets = [[], ["channel"], ["channel", "region"], ["channel", "region", "store"]]
_sets = ", ".join(
    "(" + ", ".join(["period", "ref_date"] + g + ([a] if a else [])) + ")"
    for g in _geo_sets
    for a in [None, *ATTRIBUTE_COLUMNS]
)
_customer_case = (
    "CASE "
    + " ".join(f"WHEN grouping({a}) = 0 THEN {_label_cases[a]}" for a in ATTRIBUTE_COLUMNS)
    + " ELSE 'TOUS' END"
)
_geo_labels = """
  CASE WHEN grouping(channel) = 1 THEN '0- GROUPE' ELSE coalesce(channel, 'INCONNU') END AS channel_label,
  CASE WHEN grouping(region) = 1 THEN 'TOUTES' ELSE coalesce(region, 'INCONNU') END AS region_label,
  CASE WHEN grouping(store) = 1 THEN 'TOUS' ELSE coalesce(store, 'INCONNU') END AS store_label"""

_cube_sums = ",\n  ".join(
    (f"CAST(sum({m}) AS BIGINT) AS {m}" if m in ("tickets_all", "tickets") else f"CAST(sum({m}) AS DECIMAL(28,4)) AS {m}")
    for m in CELL_MEASURES
)

SALES_CUBE_SQL = f"""
WITH cells AS ({MONTHLY_CELLS_SQL}),
p AS ({PERIODS_SQL}),
sums AS (
  SELECT period, ref_date, {_geo_labels}, {_customer_case} AS customer,
  {_cube_sums}
  FROM p GROUP BY GROUPING SETS ({_sets})
),
ids AS (SELECT p.*, h.hh FROM p, unnest(p.household_ids) h(hh)),
hh AS (
  SELECT period, ref_date, {_geo_labels}, {_customer_case} AS customer, count(DISTINCT hh) AS households
  FROM ids GROUP BY GROUPING SETS ({_sets})
)
SELECT s.period, s.ref_date, s.channel_label AS channel, s.region_label AS region, s.store_label AS store,
  s.customer, s.tickets_all, s.revenue_all, s.tickets, CAST(coalesce(h.households, 0) AS BIGINT) AS households,
  s.revenue, s.revenue_own, s.revenue_food, s.revenue_food_own, s.units, s.units_own, s.units_food,
  s.units_food_own, s.reward_now, s.reward_deferred
FROM sums s LEFT JOIN hh h
  ON s.period = h.period AND s.ref_date = h.ref_date AND s.channel_label = h.channel_label
 AND s.region_label = h.region_label AND s.store_label = h.store_label AND s.customer = h.customer
WHERE s.customer IS NOT NULL
"""

_year_rows = f"""
  SELECT *, CAST(revenue AS DECIMAL(14,4)) AS r, CAST(households AS DECIMAL(9,0)) AS h, CAST(tickets AS DECIMAL(9,0)) AS n
  FROM c WHERE (period NOT LIKE 'M-%' OR period <= 'M-{_T.month:02d}') AND year(ref_date) ="""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH c AS ({SALES_CUBE_SQL}),
a AS ({_year_rows} {_T.year}),
b AS ({_year_rows} {_T.year - 1}),
j AS (
  SELECT period, channel, region, store, customer, CAST(coalesce(a.ref_date, b.ref_date + INTERVAL 1 YEAR) AS DATE) AS ref_date,
    CAST(coalesce(a.revenue, 0) AS DECIMAL(28,4)) AS revenue_cy, CAST(coalesce(b.revenue, 0) AS DECIMAL(28,4)) AS revenue_py,
    coalesce(a.r, 0) AS r1, coalesce(b.r, 0) AS r0, a.h AS h1, b.h AS h0, a.n AS n1, b.n AS n0,
    coalesce(a.h * b.h > 0 AND a.n * b.n > 0, false) AS known
  FROM a FULL JOIN b USING (period, channel, region, store, customer)
)
SELECT period, ref_date, channel, region, store, customer, revenue_cy, revenue_py, revenue_cy - revenue_py AS revenue_change,
  CASE WHEN known THEN {sql_ratio('(h1 - h0) * r0', 'h0', 2, precision=28)} END AS households_effect,
  CASE WHEN known THEN {sql_ratio('CAST(n1 * h0 - h1 * n0 AS DECIMAL(14,0)) * r0', 'h0 * n0', 2, precision=28)} END AS frequency_effect,
  CASE WHEN known THEN {sql_ratio('r1 * n0 - n1 * r0', 'n0', 2, precision=28)} END AS basket_effect
FROM j
"""
