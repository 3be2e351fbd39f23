"""Erasing households from the written tables on request.

Sales stay as anonymous tickets, so every total keeps its value. Only what
names the households goes: their ids and cards in the ticket facts, their
numbers in the household sets of the monthly cells, and their rows in the
dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import MONTHLY_CELLS, TICKET_FACTS
from ..sources.sinks import read_properties, read_table, replace_partitions, stage, write_properties
from .context import LoyaltyRun
from .loads import FACT_CLUSTER, FACT_LOOKUP

# The most values of one IN list that Parquet row groups are searched for.
_VALUES = 10


def _among(column: str, values: Sequence[str]) -> Column:
    """Whether the column holds one of the values; false for NULL. Short lists
    let the scan skip row groups by their Bloom filters."""
    parts = [F.col(column).isin(list(values[lo : lo + _VALUES])) for lo in range(0, len(values), _VALUES)]
    return reduce(or_, parts, F.lit(False))


def _numbers(households: Sequence[str], seen: set[str]) -> list[int]:
    """The ids as the tables with numeric households hold them. An id that is
    written unlike its number counts only if some fact or card has it, so that
    asking for an unknown '007' leaves household 7 alone."""
    return sorted({int(h) for h in households if h.isdecimal() and (h in seen or str(int(h)) == h)})


def forget_in_facts(facts: str, households: Sequence[str], cards: Sequence[str], run: LoyaltyRun) -> None:
    """Clears household and card of every ticket with a listed household or
    card, and replaces only the sale days that hold such tickets."""
    table = read_table(run.spark, facts, TICKET_FACTS)
    named = _among("household_id", households) | _among("card_key", cards)
    days = sorted(r[0] for r in table.where(named).select("day").distinct().collect())
    if days:
        scope = F.col("day").isin(days)
        known = ~F.coalesce(named, F.lit(False))
        cleared = table.where(scope).withColumns({c: F.when(known, F.col(c)) for c in ("household_id", "card_key")})
        replace_partitions(cleared, facts, TICKET_FACTS, "day", scope, FACT_CLUSTER, FACT_LOOKUP)


def forget_in_cells(cells: str, numbers: Sequence[int], run: LoyaltyRun) -> None:
    """Takes the households out of the cells' household sets, replacing only
    the months whose sets hold one."""
    table = read_table(run.spark, cells, MONTHLY_CELLS)
    gone = F.array(*map(F.lit, numbers)).cast("array<bigint>")
    months = sorted(r[0] for r in table.where(F.arrays_overlap("household_ids", gone)).select("month").distinct().collect())
    if months:
        scope = F.col("month").isin(months)
        left = table.where(scope).withColumn("household_ids", F.array_except("household_ids", gone))
        replace_partitions(left, cells, MONTHLY_CELLS, "month", scope, FACT_CLUSTER)


def forget_in_dimension(path: str, households: Sequence[str], numbers: Sequence[int], run: LoyaltyRun) -> None:
    """Deletes the households' rows from a table with a `household_id`, which
    keeps its properties. A table without such rows isn't written."""
    table = run.spark.read.parquet(path)
    is_text = table.schema["household_id"].dataType.typeName() == "string"
    listed = _among("household_id", households if is_text else numbers)
    if not table.where(listed).isEmpty():
        properties = read_properties(run.spark, path)
        stage(table.where(~F.coalesce(listed, F.lit(False))), "remembered").write.mode("overwrite").parquet(path)
        if properties:
            write_properties(run.spark, path, properties)


def forget_households(run: LoyaltyRun, households: Sequence[str], facts: str, cells: str | None = None, dimensions: Sequence[str] = ()) -> DataFrame:
    """Erases the given households from the tables at the given paths and
    returns the ticket facts.

    A household's cards are forgotten with it, even where another household
    uses them too. Ids are compared exactly; unknown ones change nothing. Rows
    are never merged or dropped from the facts, so all sums stay the same.

    The request and the cards it names pass through the driver, so their size
    is that of the request, not of the tables. The facts come last: if the job
    is stopped, running it again finds all that is left to do. Another run
    changes no file.
    """
    households = sorted(set(households))
    links = run.card_households.where(_among("household_id", households)).select("card_key", "household_id").distinct().collect()
    cards = sorted({r["card_key"] for r in links if r["card_key"] is not None})
    in_facts = read_table(run.spark, facts, TICKET_FACTS).where(_among("household_id", households)).select("household_id").distinct()
    numbers = _numbers(households, {r["household_id"] for r in links} | {r[0] for r in in_facts.collect()})
    if cells and numbers:
        forget_in_cells(cells, numbers, run)
    for path in dimensions:
        forget_in_dimension(path, households, numbers, run)
    forget_in_facts(facts, households, cards, run)
    return read_table(run.spark, facts, TICKET_FACTS)
