"""Accounting for every received receipt line: loaded, left out, or counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, Rules
from .receipts import ARRIVAL, KEY, LINES
from .tickets import activity_chain_of, core_activities

AMOUNT = "decimal(28,4)"


def activity_spans(activities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(chain, department, first, last, intervals): spans of days with the
    number of core activity intervals that cover them. Spans of one department
    never overlap, so a sale line matches one of them at most, however many
    intervals hold it. Days are numbers."""
    core = core_activities(activities, rules).where("_begin <= _end AND _chain IS NOT NULL AND _dept IS NOT NULL")
    begun = core.select("_chain", "_dept", F.unix_date("_begin").alias("first"), F.lit(1).alias("step"))
    ended = core.select("_chain", "_dept", (F.unix_date("_end") + 1).alias("first"), F.lit(-1).alias("step"))
    steps = begun.unionByName(ended).groupBy("_chain", "_dept", "first").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("_chain", "_dept").orderBy("first")
    return steps.select(
        F.col("_chain").alias("chain"),
        F.col("_dept").alias("department"),
        "first",
        (F.lead("first").over(by_day) - 1).alias("last"),
        F.sum("step").over(by_day).alias("intervals"),
    ).where("intervals > 0")


def _judged_lines(receipts: DataFrame, stores: DataFrame, activities: DataFrame, rules: Rules) -> DataFrame:
    """Every line with the outcome it has if its receipt version counts, and
    the number of store and activity rows that it matches. A receipt without
    lines keeps one row without a position, since it supersedes others."""
    known = stores.where("gln IS NOT NULL").groupBy("gln").agg(F.count("*").alias("stores"))
    header = receipts.select(
        KEY,
        ARRIVAL,
        F.col("creationDate").alias("day"),
        F.col("loyaltyCardKey").alias("card_key"),
        F.col("deliveryPlaceFunctionGlnKey").alias("gln"),
        activity_chain_of(rules).alias("chain"),
        F.posexplode_outer(LINES).alias("position", "line"),
    )
    lines = header.select(
        *(c for c in header.columns if c != "line"),
        F.col("line.saleTransactionLineTypeCode").alias("type"),
        F.col("line.departmentKey").alias("department"),
        F.col("line.saleAmountWithTax").alias("amount"),
    )
    spans = activity_spans(activities, rules).alias("s")
    active = F.expr("l.chain = s.chain AND l.department = s.department AND unix_date(l.day) BETWEEN s.first AND s.last")
    matched = lines.join(known, "gln", "left").alias("l").join(spans, active, "left")
    outcome = (
        F.when(F.col("stores").isNull(), "unknown_store")
        .when(~F.coalesce(F.col("type") == rules.normal_line_type, F.lit(False)), "other_type")
        .when(F.col("intervals").isNull(), "no_core_activity")
        .otherwise("loaded")
    )
    return matched.select("l.*", outcome.alias("outcome"), F.col("intervals"))


def ticket_load_reconciliation(
    receipts: DataFrame, stores: DataFrame, activities: DataFrame, card_households: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Lines and amount per sale day and outcome, over all receipts as delivered.

    A line's outcome is the first that applies: `replay` (its receipt repeats
    another of the same key and arrival), `superseded` (its receipt has a later
    version), `unknown_store`, `other_type` (not a normal sale line),
    `no_core_activity` (its department is peripheral that day) or `loaded`.
    These add up to all delivered lines. `repeated` holds the further times
    that the ticket facts count a loaded line, because several store rows,
    activity intervals or household links match it; with `loaded` it adds up
    to the facts' revenue.

    Lines are judged where they are read and summed per receipt before they
    are shuffled. A receipt delivered many times is therefore one short row
    per task. Copies hold equal lines, so one copy's share is the sum divided
    by their number.
    """
    judged = _judged_lines(receipts, stores, activities, rules)
    loaded = F.col("outcome") == "loaded"
    per_receipt = judged.groupBy(
        KEY, ARRIVAL, "day", F.when(loaded, F.col("card_key")).alias("card_key"), "outcome",
        F.when(loaded, F.col("stores") * F.col("intervals")).alias("matches"),
    ).agg(F.count("position").alias("lines"), F.sum("amount").cast(AMOUNT).alias("amount"), F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("receipts"))
    versions = Window.partitionBy(KEY)
    known = per_receipt.select(
        "*",
        F.sum("receipts").over(Window.partitionBy(KEY, ARRIVAL)).alias("copies"),
        F.max(ARRIVAL).over(versions).eqNullSafe(F.col(ARRIVAL)).alias("latest"),
    )
    one_lines = (F.col("lines") / F.col("copies")).cast("long")
    one_amount = (F.col("amount") / F.col("copies")).cast(AMOUNT)
    counted = F.struct(F.when(F.col("latest"), F.col("outcome")).otherwise("superseded").alias("outcome"), one_lines.alias("lines"), one_amount.alias("amount"))
    replayed = F.struct(F.lit("replay").alias("outcome"), (F.col("lines") - one_lines).alias("lines"), (F.col("amount") - one_amount).cast(AMOUNT).alias("amount"))
    parts = known.select("day", "card_key", "matches", F.explode(F.array(counted, replayed)).alias("part")).where("part.lines > 0")
    still_loaded = F.col("part.outcome") == "loaded"
    # Summed per card before the cards meet their households.
    per_card = parts.groupBy(
        "day", "part.outcome", F.when(still_loaded, F.col("card_key")).alias("card_key"), F.when(still_loaded, F.col("matches")).alias("matches")
    ).agg(F.sum("part.lines").alias("lines"), F.sum("part.amount").cast(AMOUNT).alias("amount"))
    links = card_households.groupBy("card_key").agg(F.count("*").alias("links"))
    again = F.coalesce(F.col("matches") * F.coalesce("links", F.lit(1)) - 1, F.lit(0))
    first = F.struct("outcome", "lines", "amount")
    more = F.struct(F.lit("repeated").alias("outcome"), (F.col("lines") * again).alias("lines"), (F.col("amount") * again).cast(AMOUNT).alias("amount"))
    both = per_card.join(links, "card_key", "left").select("day", F.explode(F.array(first, more)).alias("part")).where("part.lines > 0")
    return both.groupBy("day", "part.outcome").agg(
        F.sum("part.lines").alias("lines"), F.coalesce(F.sum("part.amount"), F.lit(0)).cast(AMOUNT).alias("amount")
    )
