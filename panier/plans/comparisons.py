"""Jobs that compare sales between years, with the reference SQL of their results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import add_years
from ..operators import comparisons as ops
from .context import DEFAULT_AS_OF, LoyaltyRun
from .sqltext import d, sql_ratio
from .tickets import CORE_SALE_LINES_SQL, TICKET_FACTS_SQL


def channel_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households that moved between channels since the previous year."""
    run = LoyaltyRun(spark, tables_dir)
    facts = run.ticket_facts(add_years(run.as_of, -2) + timedelta(days=1), run.as_of)
    return ops.channel_migration(facts, run.as_of)


def comparable_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month and year to date against one and two years before."""
    run = LoyaltyRun(spark, tables_dir)
    periods = ops.comparison_periods(run.as_of)
    facts = run.ticket_facts(min(p[2] for p in periods), max(p[3] for p in periods))
    return ops.comparable_store_sales(facts, run.as_of)


def like_for_like_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes of each department, apart from changes of its mix."""
    return ops.like_for_like_prices(LoyaltyRun(spark, tables_dir).core_sale_lines())


_MIDDLE = d(add_years(DEFAULT_AS_OF, -1))

CHANNEL_MIGRATION_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
t AS (
  SELECT household_id, channel, day > {_MIDDLE} AS later, coalesce(sum(revenue), 0) AS revenue
  FROM tf
  WHERE household_id IS NOT NULL AND channel <> '6- AUTRES' AND day > {d(add_years(DEFAULT_AS_OF, -2))} AND day <= {d(DEFAULT_AS_OF)}
  GROUP BY ALL
),
m AS (
  SELECT household_id, later, channel FROM t
  QUALIFY row_number() OVER (PARTITION BY household_id, later ORDER BY revenue DESC, channel) = 1
),
h AS (
  SELECT household_id, coalesce(sum(revenue) FILTER (WHERE NOT later), 0) AS before, coalesce(sum(revenue) FILTER (WHERE later), 0) AS after
  FROM t GROUP BY 1
)
SELECT coalesce(b.channel, 'none') AS from_channel, coalesce(a.channel, 'none') AS to_channel, count(*) AS households,
  CAST(sum(before) AS DECIMAL(28,4)) AS revenue_before, CAST(sum(after) AS DECIMAL(28,4)) AS revenue_after
FROM h
LEFT JOIN m b ON b.household_id = h.household_id AND NOT b.later
LEFT JOIN m a ON a.household_id = h.household_id AND a.later
GROUP BY 1, 2
"""

_PERIODS = ", ".join(f"('{p}', {back}, {d(lo)}, {d(hi)})" for p, back, lo, hi in ops.comparison_periods(DEFAULT_AS_OF))

COMPARABLE_STORE_SALES_SQL = f"""
WITH tf AS ({TICKET_FACTS_SQL}),
p(period, years_back, start_day, end_day) AS (VALUES {_PERIODS}),
s AS (
  SELECT period, years_back, start_day, end_day, store_gln, store, region, sum(revenue) AS revenue
  FROM tf JOIN p ON day BETWEEN start_day AND end_day GROUP BY ALL
),
c AS (SELECT *, count(*) OVER (PARTITION BY period, store_gln, store, region) = 3 AS comparable FROM s),
r AS (
  SELECT period, years_back, region, start_day, end_day, count(*) AS stores, count(*) FILTER (WHERE comparable) AS comparable_stores,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE comparable), 0) AS DECIMAL(28,4)) AS comparable_revenue
  FROM c GROUP BY ALL
)
SELECT r.*, {sql_ratio('r.comparable_revenue - e.comparable_revenue', 'e.comparable_revenue', 4, precision=20)} AS comparable_growth
FROM r LEFT JOIN r e ON e.period = r.period AND e.years_back = r.years_back + 1 AND e.region IS NOT DISTINCT FROM r.region
"""

LIKE_FOR_LIKE_PRICES_SQL = f"""
WITH p AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, department, barcode, CAST(sum(amount) AS DOUBLE) AS amount, CAST(sum(quantity) AS DOUBLE) AS quantity
  FROM ({CORE_SALE_LINES_SQL}) WHERE barcode IS NOT NULL AND amount > 0 AND quantity > 0 GROUP BY ALL
),
t AS (SELECT month, department, sum(amount) AS amount, sum(amount) / sum(quantity) AS unit_price FROM p GROUP BY ALL),
i AS (
  SELECT n.month, n.department, count(*) AS products, sum(n.amount) AS amount,
    sum(n.amount / n.quantity * o.quantity) / sum(o.amount) AS price_index
  FROM p n JOIN p o ON o.month = n.month - INTERVAL 1 YEAR AND o.department = n.department AND o.barcode = n.barcode GROUP BY ALL
)
SELECT i.month, i.department, products, i.amount / t.amount AS coverage, price_index,
  t.unit_price / o.unit_price AS unit_price_index, t.unit_price / o.unit_price / price_index AS mix_index
FROM i JOIN t ON t.month = i.month AND t.department = i.department
JOIN t o ON o.month = i.month - INTERVAL 1 YEAR AND o.department = i.department
"""
