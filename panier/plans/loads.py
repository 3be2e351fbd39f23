"""Jobs that write tables: the ticket load by day range, the merge of newly
arrived receipts, the incremental cell refresh, the dimension refresh, the
report refresh and receipt quarantine.

Every write is a replace of whole tables or of whole partitions, so a rerun
or a restart after a failure leaves exactly one copy.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_months, month_first, month_last
from ..operators import cube as cube_ops
from ..operators import history
from ..operators import receipts as receipt_ops
from ..operators import report as report_ops
from ..operators import tickets as ticket_ops
from ..operators.cells import CELL_COLUMNS
from ..sources.schemas import MONTHLY_CELLS, REPORT_RUNS, TICKET_FACTS
from ..sources.sinks import (
    append_rows,
    ensure_table,
    expiry_properties,
    read_properties,
    read_table,
    replace_partitions,
    replace_table,
    scratch_path,
    stage,
    write_partitioned,
    write_properties,
)
from .context import DEFAULT_AS_OF, LoyaltyRun
from .dimensions import STORE_DIMENSION_SQL
from .report import monthly_cells_sql
from .tickets import TICKET_FACTS_SQL
from .sqltext import d
from .warehouse import table_path

FACT_CLUSTER = ["channel", "region", "store"]
# Columns by which single rows of the fact table are searched.
FACT_LOOKUP = ["household_id", "card_key"]
# Default lower ingestion bound of the merge job: receipts that arrived after
# it are merged into a table holding everything that arrived before.
DEFAULT_MERGE_SINCE = datetime(2025, 12, 15, tzinfo=timezone.utc)
# Default reporting dates of the run history.
DEFAULT_RUNS = (add_months(DEFAULT_AS_OF, -2), add_months(DEFAULT_AS_OF, -1), DEFAULT_AS_OF)


def sales_day_span(run: LoyaltyRun) -> tuple[date, date]:
    """First and last sale day present in the receipts."""
    row = run.table("sale_receipts").agg(F.min("creationDate"), F.max("creationDate")).first()
    return row[0], row[1]


def load_tickets(run: LoyaltyRun, target: str, start: date, end: date) -> DataFrame:
    """Loads ticket facts for sale days in [start, end] into the fact table
    at `target`, replacing those days only, and returns the loaded days."""
    facts = run.ticket_facts(start, end)
    scope = F.col("day").between(F.lit(start), F.lit(end))
    return replace_partitions(facts, target, TICKET_FACTS, "day", scope, FACT_CLUSTER, FACT_LOOKUP)


def merge_tickets(run: LoyaltyRun, target: str, since: datetime, until: datetime) -> DataFrame:
    """Merges receipts that arrived in (since, until] into the fact table.

    The upper bound is recorded with the table. Where one is recorded, it
    takes the place of `since`: no arrival is left out between two merges, and
    rerunning a window that is already merged changes nothing.

    A receipt key with a new arrival has its latest version among the new
    rows, so its facts are recomputed from those rows alone. The sale days
    touched by a changed key, before or after, are rewritten: their old rows
    minus the changed keys, plus the new facts.
    """
    spark = run.spark
    merged_until = read_properties(spark, target).get("ingested_until")
    if merged_until:
        since = datetime.fromisoformat(merged_until)
    if until <= since:
        return read_table(spark, target, TICKET_FACTS)
    receipts = run.table("sale_receipts")
    window = receipts.where((F.col("ingestedAt") > F.lit(since)) & (F.col("ingestedAt") <= F.lit(until)))
    changed = window.select(F.col("saleTransactionKey").alias("ticket_id")).distinct()
    new_facts = stage(
        ticket_ops.ticket_facts(
            window, run.stores, run.table("barcodes"), run.table("peripheral_activities"), run.card_households,
            rules=run.rules,
        ),
        "merge-new",
    )
    current = read_table(spark, target, TICKET_FACTS)
    old_changed = current.join(changed, "ticket_id", "left_semi")
    days = {r[0] for r in old_changed.select("day").union(new_facts.select("day")).distinct().collect()}
    if days:
        scope = F.col("day").isin(sorted(days))
        kept = current.where(scope).join(changed, "ticket_id", "left_anti")
        rows = kept.unionByName(new_facts.select(kept.columns))
        replace_partitions(rows, target, TICKET_FACTS, "day", scope, FACT_CLUSTER, FACT_LOOKUP)
    write_properties(spark, target, {"ingested_until": until.isoformat()})
    return read_table(spark, target, TICKET_FACTS)


def refresh_cell_months(run: LoyaltyRun, target: str, months: list[date]) -> DataFrame:
    """Recomputes the monthly cells of the chosen months and replaces those
    month partitions of the cells table; returns the chosen months' rows."""
    months = sorted({month_first(m) for m in months})
    ranges = [(m, month_last(m)) for m in months]
    cells = run.monthly_cells(ranges=ranges)
    scope = F.col("month").isin(months)
    return replace_partitions(cells, target, MONTHLY_CELLS, "month", scope, FACT_CLUSTER)


def append_report_runs(run: LoyaltyRun, target: str, runs: Iterable[date]) -> DataFrame:
    """Adds the monthly figures of the given reporting dates to the history
    table at `target`, which is created if missing, and returns the history.

    Each figure comes with its revenue change since the latest earlier run.
    Dates that the history holds already add nothing. All new rows are written
    as one file, which appears whole or not at all; the others stay as they
    are. The table has no expiry.
    """
    spark = run.spark
    ensure_table(spark, target, REPORT_RUNS)
    past = read_table(spark, target, REPORT_RUNS)
    known = {r[0] for r in past.select("run_date").distinct().collect()}
    missing = sorted(set(runs) - known)
    if missing:
        dims = run.stores, run.table("barcodes"), run.table("peripheral_activities"), run.card_households
        new = stage(history.sales_by_run(run.table("sale_receipts"), *dims, missing, run.rules), "report-runs")
        dates = sorted(known | {r[0] for r in new.select("run_date").distinct().collect()})
        steps = spark.createDataFrame(list(zip(dates[1:], dates)), "run_date date, earlier date")
        figures = ["run_date", "month", "channel", "revenue"]
        before = past.select(figures).unionByName(new.select(figures)).toDF("earlier", "month", "channel", "revenue_before")
        compared = new.join(steps, "run_date", "left").join(before, ["earlier", "month", "channel"], "left")
        rows = compared.withColumn("revenue_change", F.col("revenue") - F.col("revenue_before"))
        append_rows(rows.coalesce(1), target, REPORT_RUNS)
    return read_table(spark, target, REPORT_RUNS)


# ---------------------------------------------------------------------------
# Jobs taking (spark, tables_dir).


def load_ticket_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every sale day of the receipts into the fact table."""
    run = LoyaltyRun(spark, tables_dir)
    start, end = sales_day_span(run)
    return load_tickets(run, table_path(spark, "ticket_facts"), start, end).select(ticket_ops.TICKET_COLUMNS)


def ticket_facts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the fact table from receipts that arrived up to the merge
    bound, then merges every later arrival into it."""
    run = LoyaltyRun(spark, tables_dir)
    target = table_path(spark, "ticket_facts_merged")
    receipts = run.table("sale_receipts")
    until = receipts.agg(F.max("ingestedAt")).first()[0]
    # Collected timestamps are naive local times; make the instant explicit.
    until = until.astimezone(timezone.utc)
    since = min(DEFAULT_MERGE_SINCE, until)
    before = receipts.where(F.col("ingestedAt") <= F.lit(since))
    initial = ticket_ops.ticket_facts(
        before, run.stores, run.table("barcodes"), run.table("peripheral_activities"), run.card_households
    )
    write_partitioned(initial.select([f.name for f in TICKET_FACTS.fields]), target, ["day"], FACT_CLUSTER, FACT_LOOKUP)
    write_properties(spark, target, {"ingested_until": since.isoformat()})
    return merge_tickets(run, target, since, until).select(ticket_ops.TICKET_COLUMNS)


def report_run_history(spark: SparkSession, tables_dir: str, runs: Iterable[date] = DEFAULT_RUNS, target: str | None = None) -> DataFrame:
    """Records what each reporting date knew of every month's sales, which
    shows how late and corrected receipts restate earlier months. Without a
    `target`, a new history begins."""
    return append_report_runs(LoyaltyRun(spark, tables_dir), target or scratch_path(spark, "report-run-history"), runs)


def incremental_cells_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the cells table, then recomputes the last three months up to
    the reporting date and replaces only those months."""
    run = LoyaltyRun(spark, tables_dir)
    target = table_path(spark, "monthly_cells_incremental")
    replace_table(run.monthly_cells(), target, None, ["month"], FACT_CLUSTER)
    last = month_first(run.as_of)
    months = [add_months(last, -2), add_months(last, -1), last]
    return refresh_cell_months(run, target, months).select(CELL_COLUMNS)


def refresh_dimensions(spark: SparkSession, tables_dir: str, folder: str = "shared_layer") -> DataFrame:
    """Rebuilds the six dimension tables of the shared layer (under the given
    folder of the warehouse), each stamped to expire, and returns
    one row per table with its row count and location."""
    run = LoyaltyRun(spark, tables_dir)
    ttl = run.rules.table_ttl_days
    tables = {
        "stores": (run.stores, None),
        "card_households": (run.card_households, None),
        "subscription_periods": (run.subscription_periods, None),
        "app_active_months": (run.app_active_months, None),
        "household_segment_months": (run.segment_months, ["month"]),
        "club_members": (run.club_members, None),
    }
    summary = []
    for name, (df, parts) in tables.items():
        path = table_path(spark, f"{folder}/{name}")
        written = replace_table(df, path, ttl, parts)
        summary.append((name, path, written.count(), expiry_properties(ttl)["expires_at"]))
    return spark.createDataFrame(summary, "table string, path string, rows bigint, expires_at string")


def monthly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the monthly cells, the cube and the year-over-year report as
    tables under the warehouse's `report_layer` folder, each stage reading
    the previous one from storage."""
    run = LoyaltyRun(spark, tables_dir)
    ttl = run.rules.table_ttl_days
    cells = replace_table(
        run.monthly_cells(), table_path(spark, "report_layer/monthly_cells"), ttl, ["month"], FACT_CLUSTER
    )
    cube = replace_table(
        cube_ops.sales_cube(cells, run.as_of), table_path(spark, "report_layer/sales_cube"), ttl, ["ref_date"], FACT_CLUSTER
    )
    report = report_ops.report(cube, run.as_of)
    return replace_table(report, table_path(spark, "report_layer/commercial_equation"), ttl, ["ref_date"], ["channel", "customer"])


def receipt_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates every received receipt, writes failing versions with their
    reasons to a quarantine table and passing ones to a clean receipts
    table, and returns the quarantined rows."""
    run = LoyaltyRun(spark, tables_dir)
    validated = stage(
        receipt_ops.receipt_validation(run.table("sale_receipts"), run.stores, run.table("card_holders")), "validated"
    )
    write_partitioned(receipt_ops.clean(validated), table_path(spark, "clean_receipts"), ["creationDate"])
    return replace_table(receipt_ops.quarantined(validated), table_path(spark, "quarantined_receipts"), None)


# ---------------------------------------------------------------------------
# Reference SQL.

_last = month_first(DEFAULT_AS_OF)
REFRESHED_MONTHS = [add_months(_last, -2), add_months(_last, -1), _last]

INCREMENTAL_CELLS_REFRESH_SQL = monthly_cells_sql([(m, month_last(m)) for m in REFRESHED_MONTHS])

# After loading every sale day, and after merging every arrival, the fact
# table equals the ticket facts over all receipts.
LOAD_TICKET_FACTS_SQL = TICKET_FACTS_SQL
TICKET_FACTS_UPSERT_SQL = TICKET_FACTS_SQL

def _run_sql(run: date) -> str:
    """The ticket facts of one reporting date, summed by month and channel."""
    known = f"(SELECT * FROM sale_receipts WHERE CAST(ingestedAt AT TIME ZONE 'UTC' AS DATE) <= {d(run)})"
    return f"""
SELECT {d(run)} AS run_date, CAST(date_trunc('month', day) AS DATE) AS month, channel, count(DISTINCT ticket_id) AS tickets,
  count(DISTINCT household_id) AS households, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
FROM ({TICKET_FACTS_SQL.replace("FROM sale_receipts", f"FROM {known}")})
WHERE day <= {d(run)} AND channel <> '6- AUTRES' GROUP BY ALL"""


REPORT_RUN_HISTORY_SQL = f"""
WITH runs AS ({" UNION ALL ".join(map(_run_sql, DEFAULT_RUNS))}),
steps AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS earlier FROM (SELECT DISTINCT run_date FROM runs))
SELECT r.*, CAST(r.revenue - b.revenue AS DECIMAL(28,4)) AS revenue_change
FROM runs r JOIN steps USING (run_date) LEFT JOIN runs b ON b.run_date = earlier AND b.month = r.month AND b.channel = r.channel
"""

RECEIPT_VALIDATION_SQL = f"""
WITH stores AS ({STORE_DIMENSION_SQL}),
r AS (SELECT DISTINCT ON (saleTransactionKey, ingestedAt) * FROM sale_receipts),
v AS (
  SELECT saleTransactionKey AS ticket_id, ingestedAt AS ingested_at, creationDate AS day,
    deliveryPlaceFunctionGlnKey AS store_gln,
    list_sort(list_filter([
      CASE WHEN coalesce(len(saleTransactionLineList), 0) = 0 THEN 'no_lines' END,
      CASE WHEN deliveryPlaceFunctionGlnKey IS NULL
             OR deliveryPlaceFunctionGlnKey NOT IN (SELECT gln FROM stores WHERE gln IS NOT NULL)
           THEN 'unknown_store' END,
      CASE WHEN loyaltyCardKey IS NOT NULL AND loyaltyCardKey NOT IN (SELECT loyaltyCardKey FROM card_holders)
           THEN 'unknown_card' END,
      CASE WHEN coalesce(list_bool_or(list_transform(saleTransactionLineList,
             lambda x: x.saleAmountWithTax IS NULL OR x.saleUnitQuantity IS NULL OR x.departmentKey IS NULL)), false)
           THEN 'bad_line' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM r
)
SELECT * FROM v WHERE len(reasons) > 0
"""
