"""The daily run: newly arrived receipts go into the written ticket facts, and
from there into the monthly cells, the cube and the year-over-year report."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import in_ranges, month_last
from ..operators import cube, households, report
from ..operators.cells import default_ranges
from ..sources.schemas import MONTHLY_CELLS, SALES_CUBE, TICKET_FACTS
from ..sources.sinks import (
    expiry_properties,
    read_properties,
    read_table,
    replace_partitions,
    replace_table,
    scratch_path,
    write_partitioned,
    write_properties,
)
from .context import DEFAULT_AS_OF, LoyaltyRun
from .loads import DEFAULT_MERGE_SINCE, FACT_CLUSTER, FACT_LOOKUP, merge_tickets
from .report import SALES_CUBE_SQL


def new_club_members(before: LoyaltyRun, after: LoyaltyRun) -> DataFrame:
    """Members that count as such only since the receipts that `after` knows
    and `before` doesn't: a late receipt can make a household active."""
    arrived = after.table("sale_receipts").where(F.col("ingestedAt") > F.lit(before.received_until))
    active = households.active_households(arrived, after.card_households, after.as_of)
    newly = active.join(before.active_households, "household_id", "left_anti")
    return households.club_members(after.table("account_clubs"), after.card_households, newly, after.as_of, after.rules)


def changed_months(before: LoyaltyRun, after: LoyaltyRun) -> list[date]:
    """Months whose cells can differ between two states of the receipts.

    These are the sale months of every version of a receipt that arrived in
    between, as a new version may move a sale, and the months in which new
    club members shopped since they enrolled. `after` needs its fact table.
    Nothing here depends on what an interrupted run had already written.
    """
    receipts = after.table("sale_receipts")
    keys = receipts.where(F.col("ingestedAt") > F.lit(before.received_until)).select("saleTransactionKey").distinct()
    sales = receipts.select("saleTransactionKey", "creationDate").join(keys, "saleTransactionKey", "left_semi")
    visits = after.ticket_facts().select("household_id", F.trunc("day", "month").alias("month"))
    members = visits.join(new_club_members(before, after), "household_id").where(F.col("month") >= F.col("enrol_month"))
    months = sales.select(F.trunc("creationDate", "month").alias("month")).union(members.select("month")).distinct()
    return sorted(r[0] for r in months.collect() if r[0] is not None)


def refresh_report(spark: SparkSession, tables_dir: str, folder: str, as_of: date, until: datetime) -> DataFrame:
    """Brings the tables in `folder` to the receipts that arrived by `until`,
    and returns the cube table.

    The folder holds `ticket_facts`, `monthly_cells`, `sales_cube` and
    `commercial_equation`. The bound that they have reached is recorded last,
    so a run that was cut short is simply run again. A bound already reached
    changes nothing. The first run builds all tables; a run for another
    reporting date builds all but the facts anew.
    """
    facts, cells, sales, equation = (f"{folder}/{t}" for t in ("ticket_facts", "monthly_cells", "sales_cube", "commercial_equation"))
    state = read_properties(spark, folder)
    known = datetime.fromisoformat(state["ingested_until"]) if state else None
    same_date = state.get("as_of") == as_of.isoformat()
    if known and same_date and until <= known:
        return read_table(spark, sales, SALES_CUBE).select(cube.CUBE_COLUMNS)
    if known:
        # An interrupted run may have taken later receipts into the facts.
        until = max(until, datetime.fromisoformat(read_properties(spark, facts)["ingested_until"]))
    run = LoyaltyRun(spark, tables_dir, as_of, received_until=until)
    if known:
        merge_tickets(run, facts, known, until)
    else:
        write_partitioned(run.ticket_facts().select(TICKET_FACTS.fieldNames()), facts, ["day"], FACT_CLUSTER, FACT_LOOKUP)
        write_properties(spark, facts, {"ingested_until": until.isoformat()})
    after = LoyaltyRun(spark, tables_dir, as_of, facts_table=facts, received_until=until)
    ttl = after.rules.table_ttl_days
    changed = True
    if same_date:
        before = LoyaltyRun(spark, tables_dir, as_of, received_until=known)
        (first, last), = default_ranges(as_of)
        months = [m for m in changed_months(before, after) if first <= m <= last]
        changed = bool(months)
        if changed:
            spans = [(m, min(month_last(m), last)) for m in months]
            tickets = after.enriched(after.ticket_facts().where(in_ranges("day", spans)))
            replace_partitions(after.monthly_cells(spans, enriched=tickets), cells, MONTHLY_CELLS, "month", F.col("month").isin(months), FACT_CLUSTER)
            write_properties(spark, cells, expiry_properties(ttl))
    else:
        replace_table(after.monthly_cells(), cells, ttl, ["month"], FACT_CLUSTER)
    if changed:
        table = cube.sales_cube(read_table(spark, cells, MONTHLY_CELLS), as_of)
        written = replace_table(table, sales, ttl, ["ref_date"], FACT_CLUSTER)
        replace_table(report.report(written, as_of), equation, ttl, ["ref_date"], ["channel", "customer"])
    write_properties(spark, folder, {"ingested_until": until.isoformat(), "as_of": as_of.isoformat()})
    return read_table(spark, sales, SALES_CUBE).select(cube.CUBE_COLUMNS)


def incremental_report_refresh(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, since: datetime = DEFAULT_MERGE_SINCE, until: datetime | None = None
) -> DataFrame:
    """Builds the report's tables from receipts that arrived by `since`, then
    brings them up to `until`, by default the last arrival, as the next day's
    run would."""
    if until is None:
        latest = LoyaltyRun(spark, tables_dir).table("sale_receipts").agg(F.max("ingestedAt")).first()[0]
        until = latest.astimezone(timezone.utc) if latest else since
    folder = scratch_path(spark, "daily-report")
    refresh_report(spark, tables_dir, folder, as_of, min(since, until))
    return refresh_report(spark, tables_dir, folder, as_of, until)


# Once all receipts are taken in, the cube is that of a full computation.
INCREMENTAL_REPORT_REFRESH_SQL = SALES_CUBE_SQL
