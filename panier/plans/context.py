"""A run of the loyalty jobs: sources, reporting date, rules and the shared
intermediate tables, each built once per run and reused by every job."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, Rules
from ..operators import cells as cells_ops
from ..operators import households as hh_ops
from ..operators import segments as seg_ops
from ..operators import stores as store_ops
from ..operators import tickets as ticket_ops
from ..operators.enrichment import enrich_tickets
from ..functions.dates import day_range_filter
from ..sources.schemas import TICKET_FACTS
from ..sources.sinks import read_table, stage
from ..sources.tables import Sources

# Default reporting date of the jobs when none is given.
DEFAULT_AS_OF = date(2025, 12, 15)


class LoyaltyRun:
    """Builds the shared layer and the fact tables of one reporting date.

    Every property is a lazy DataFrame; nothing runs until a job writes or
    collects a result.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of: date = DEFAULT_AS_OF,
        rules: Rules = DEFAULT_RULES,
        facts_table: str | None = None,
        received_until: datetime | None = None,
    ):
        """`facts_table` names a loaded ticket fact table (see
        `plans.loads.load_tickets`); when given, ticket facts are read from
        it, pruned to the asked days, instead of being rebuilt from receipts.
        With `received_until`, the run knows only receipts that had arrived by
        then."""
        self.spark = spark
        self.sources = Sources(spark, tables_dir)
        self.as_of = as_of
        self.rules = rules
        self.facts_table = facts_table
        self.received_until = received_until

    def table(self, name: str) -> DataFrame:
        table = self.sources.table(name)
        if name == "sale_receipts" and self.received_until:
            return table.where(F.col("ingestedAt") <= F.lit(self.received_until))
        return table

    @cached_property
    def stores(self) -> DataFrame:
        return store_ops.store_dimension(self.table("locations"), rules=self.rules)

    @cached_property
    def card_households(self) -> DataFrame:
        return hh_ops.card_households(self.table("card_holders"), self.rules)

    @cached_property
    def subscription_periods(self) -> DataFrame:
        return hh_ops.subscription_periods(self.table("subscriptions"), self.card_households, self.as_of, rules=self.rules)

    @cached_property
    def app_active_months(self) -> DataFrame:
        return hh_ops.app_active_months(
            self.table("app_activity"),
            self.table("app_users"),
            self.table("card_links"),
            self.table("card_holders"),
            self.as_of,
            self.rules,
        )

    @cached_property
    def segment_months(self) -> DataFrame:
        return seg_ops.household_segment_months(self.table("household_segments"), self.rules)

    @cached_property
    def active_households(self) -> DataFrame:
        return hh_ops.active_households(self.table("sale_receipts"), self.card_households, self.as_of)

    @cached_property
    def club_members(self) -> DataFrame:
        return hh_ops.club_members(
            self.table("account_clubs"), self.card_households, self.active_households, self.as_of, self.rules
        )

    @cached_property
    def pass_holders(self) -> DataFrame:
        return hh_ops.pass_holders(self.table("pass_cards"))

    def ticket_facts(self, start: date | None = None, end: date | None = None) -> DataFrame:
        if self.facts_table:
            table = read_table(self.spark, self.facts_table, TICKET_FACTS)
            return table.where(day_range_filter("day", start, end)).select(ticket_ops.TICKET_COLUMNS)
        return ticket_ops.ticket_facts(
            self.table("sale_receipts"),
            self.stores,
            self.table("barcodes"),
            self.table("peripheral_activities"),
            self.card_households,
            start,
            end,
            self.rules,
        )

    def core_sale_lines(self, start: date | None = None, end: date | None = None) -> DataFrame:
        return ticket_ops.core_sale_lines(
            self.table("sale_receipts"),
            self.stores,
            self.table("barcodes"),
            self.table("peripheral_activities"),
            start,
            end,
            self.rules,
        )

    def staged_facts(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Ticket facts written once to the shared checkpoint folder and read
        back, for jobs that read them more than once (a loaded fact table is
        read as it is)."""
        if self.facts_table:
            return self.ticket_facts(start, end)
        return stage(self.ticket_facts(start, end), "ticket-facts")

    def enriched(self, tickets: DataFrame | None = None, start: date | None = None, end: date | None = None) -> DataFrame:
        tickets = tickets if tickets is not None else self.staged_facts(start, end)
        return enrich_tickets(
            tickets,
            self.club_members,
            self.pass_holders,
            self.app_active_months,
            self.subscription_periods,
            self.segment_months,
            self.rules,
        )

    def monthly_cells(self, ranges=None, households: str = "ids", compat: bool = False, enriched: DataFrame | None = None) -> DataFrame:
        ranges = ranges or cells_ops.default_ranges(self.as_of)
        if enriched is None:
            lo = min(r[0] for r in ranges)
            hi = max(r[1] for r in ranges)
            enriched = self.enriched(start=lo, end=hi)
        return cells_ops.monthly_cells(enriched, self.as_of, ranges, households, compat, self.rules)
