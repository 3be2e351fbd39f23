"""Monthly sales as each of several reporting dates saw them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, Rules
from ..sources.sinks import stage
from .receipts import ARRIVAL, KEY
from .tickets import attach_households, channel_receipts, core_lines_of, ticket_measures

DAY_MICROS = 86_400_000_000


def _first_run(day: Column, runs: Sequence[date]) -> Column:
    """Position of the first run on or after a day given as a number."""
    return sum(((day > F.unix_date(F.lit(r))).cast("int") for r in runs), F.lit(0))


def versions_by_run(receipts: DataFrame, runs: Sequence[date]) -> DataFrame:
    """The receipt versions that some run sees, with `first_run`, the position
    of the first run after their arrival. Of versions that arrived between two
    runs, only the last is ever seen. Days of arrival are UTC days."""
    arrived = F.floor(F.unix_micros(ARRIVAL) / DAY_MICROS)
    seen = receipts.withColumn("first_run", _first_run(arrived, runs)).where(F.col("first_run") < len(runs))
    newest = Window.partitionBy(KEY, "first_run").orderBy(F.col(ARRIVAL).desc())
    return seen.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def _replaced(receipts: DataFrame, runs: Sequence[date]) -> DataFrame:
    """(ticket_id, first_run, next_run): versions that a later run no longer
    sees. Reads the keys and arrivals only."""
    arrived = F.floor(F.unix_micros(ARRIVAL) / DAY_MICROS)
    starts = receipts.select(F.col(KEY).alias("ticket_id"), _first_run(arrived, runs).alias("first_run")).where(F.col("first_run") < len(runs))
    several = starts.groupBy("ticket_id").agg(F.sort_array(F.collect_set("first_run")).alias("starts")).where("size(starts) > 1")
    return several.select("ticket_id", F.inline(F.arrays_zip(F.expr("slice(starts, 1, size(starts) - 1)").alias("first_run"), F.expr("slice(starts, 2, size(starts) - 1)").alias("next_run"))))


def sales_by_run(
    receipts: DataFrame,
    stores: DataFrame,
    barcodes: DataFrame,
    activities: DataFrame,
    card_households: DataFrame,
    runs: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Tickets, households and revenue per run, month and main channel.

    The run on a date sees the sale days up to it, from the receipts that had
    arrived by then. Each receipt version is turned into tickets once and
    carries the range of runs that see it, so the receipts are read in one
    pass however many runs are asked for. Tickets and households are reduced
    within a range before the range is spread over its runs.

    runs: different dates in ascending order.
    """
    channelled = channel_receipts(versions_by_run(receipts, runs), stores, rules)
    tickets = ticket_measures(core_lines_of(channelled, barcodes, activities, rules), ("first_run",))
    facts = attach_households(tickets, card_households, rules, ("first_run",)).where(F.col("channel") != rules.channel_other)
    until = F.coalesce(F.col("next_run"), F.lit(len(runs))) - 1
    seen = facts.join(_replaced(receipts, runs), ["ticket_id", "first_run"], "left").select(
        "ticket_id", "household_id", "channel", "revenue", F.trunc("day", "month").alias("month"),
        F.greatest("first_run", _first_run(F.unix_date("day"), runs)).alias("since"), until.alias("until"),
    )
    seen = stage(seen.where("since <= until"), "sales-by-run")
    ranges = ["month", "channel", "since", "until"]
    run = F.explode(F.sequence("since", "until")).alias("run")
    tickets = seen.groupBy(*ranges, "ticket_id").agg(F.sum("revenue").alias("revenue")).groupBy(*ranges).agg(F.count("*").alias("tickets"), F.sum("revenue").alias("revenue"))
    tickets = tickets.select("*", run).groupBy("run", "month", "channel").agg(F.sum("tickets").alias("tickets"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    households = seen.where("household_id IS NOT NULL").select(*ranges, "household_id").distinct().select("month", "channel", "household_id", run).distinct()
    households = households.groupBy("run", "month", "channel").agg(F.count("*").alias("households"))
    dates = F.array(*map(F.lit, runs))
    return tickets.join(households, ["run", "month", "channel"], "left").select(
        F.get(dates, F.col("run")).alias("run_date"), "month", "channel", "tickets",
        F.coalesce("households", F.lit(0)).cast("long").alias("households"), F.col("revenue").cast("decimal(28,4)").alias("revenue"),
    )
