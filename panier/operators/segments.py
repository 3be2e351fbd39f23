"""Household segment snapshots: scores, labels, forward fill and history checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, Rules

SEGMENT_COLUMNS = ["seg_style", "seg_mix", "seg_mix_online", "seg_rhythm", "seg_lifestage"]


def _household_number() -> Column:
    return F.col("householdId").cast("bigint")


def segment_scores(household_segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The two child scores per household, segment and month: the greatest
    numeric value of each score code over the group's context elements, 0
    when the code is absent; groups with no context element have no row."""
    code_02, code_35 = rules.score_codes
    elems = household_segments.where(F.col("monthUpdatedate") >= F.lit(rules.segments_since)).select(
        _household_number().alias("household_id"),
        F.col("segmentId").alias("segment_id"),
        F.col("monthUpdatedate").alias("month"),
        F.explode("segmentContextInfomationList").alias("ctx"),
    )
    value = F.col("ctx.contextValue").try_cast("double")

    def score(code: str) -> Column:
        return F.max(F.when(F.col("ctx.contextCode") == code, value).otherwise(F.lit(0.0)))

    return elems.groupBy("household_id", "segment_id", "month").agg(
        score(code_02).alias("score_02"), score(code_35).alias("score_35")
    )


def segment_label(rules: Rules = DEFAULT_RULES) -> Column:
    """The report label of one snapshot row, from its segmentation, code,
    name and (for life stage) the child scores; NULL when no rule matches."""
    seg_type = F.col("segmentationCode")
    code = F.col("segmentCode")
    name = F.col("segmentName")
    style = None
    for prefix in rules.style_prefixes:
        style = F.when(name.startswith(prefix), F.lit(prefix)) if style is None else style.when(name.startswith(prefix), F.lit(prefix))
    rhythm = None
    for c, label in rules.rhythm_labels:
        rhythm = F.when(code == c, F.lit(label)) if rhythm is None else rhythm.when(code == c, F.lit(label))
    has_child_score = (F.col("score_02") > 0) | (F.col("score_35") > 0)
    lifestage = (
        F.when((code == "1") & F.col("score_02").isNotNull() & has_child_score, F.lit(rules.lifestage_young_children))
        .when((code == "1") & F.col("score_02").isNotNull(), F.lit(rules.lifestage_older_children))
    )
    for c, label in rules.lifestage_no_children:
        lifestage = lifestage.when(code == c, F.lit(label))
    return (
        F.when(seg_type == rules.seg_food, style)
        .when(seg_type.isin(rules.seg_mix, rules.seg_mix_online), name)
        .when(seg_type == rules.seg_rhythm, rhythm)
        .when(seg_type == rules.seg_lifestage, lifestage)
    )


def segment_history(household_segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One label per household, month and segmentation (the greatest wins),
    pivoted to five columns by conditional MAX in a single aggregation."""
    types = [rules.seg_food, rules.seg_mix, rules.seg_mix_online, rules.seg_rhythm, rules.seg_lifestage]
    rows = household_segments.where(
        (F.col("monthUpdatedate") >= F.lit(rules.segments_since))
        & F.col("segmentationCode").isin(types)
        & (F.col("segmentCode").isNotNull() | F.col("segmentName").isNotNull())
    ).select(
        _household_number().alias("household_id"),
        F.col("segmentId").alias("segment_id"),
        F.col("monthUpdatedate").alias("month"),
        "segmentationCode",
        "segmentCode",
        "segmentName",
    )
    scores = segment_scores(household_segments, rules)
    labelled = rows.join(scores, ["household_id", "segment_id", "month"], "left").withColumn("label", segment_label(rules))
    by_type = dict(zip(types, SEGMENT_COLUMNS))
    return labelled.groupBy("household_id", "month").agg(
        *[F.max(F.when(F.col("segmentationCode") == t, F.col("label"))).alias(c) for t, c in by_type.items()]
    )


def household_segment_months(household_segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Five segment labels per household and snapshot month, each NULL
    taking the household's latest earlier non-NULL label."""
    history = segment_history(household_segments, rules)
    w = Window.partitionBy("household_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return history.select(
        "household_id",
        "month",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in SEGMENT_COLUMNS],
    )


def _style_steps(segment_months: DataFrame, rules: Rules) -> DataFrame:
    w = Window.partitionBy("household_id").orderBy("month")
    style = F.coalesce(F.col("seg_style"), F.lit(rules.no_segment))
    return segment_months.select("household_id", "month", style.alias("style")).withColumn(
        "prev_style", F.lag("style").over(w)
    )


def segment_transitions(segment_months: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Households moving between food styles from one snapshot to their next."""
    steps = _style_steps(segment_months, rules).where(F.col("prev_style").isNotNull())
    return steps.groupBy(
        "month", F.col("prev_style").alias("from_style"), F.col("style").alias("to_style")
    ).agg(F.count(F.lit(1)).alias("households"))


def segment_validity_intervals(segment_months: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of equal food style per household as validity intervals.

    A run ends the day before the household's next snapshot month after it,
    or stays open after the last one.
    """
    steps = _style_steps(segment_months, rules)
    w = Window.partitionBy("household_id").orderBy("month")
    runs = steps.withColumn(
        "_new", F.when(F.col("prev_style").isNull() | (F.col("prev_style") != F.col("style")), 1).otherwise(0)
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.withColumn("_next", F.lead("month").over(w))
    return runs.groupBy("household_id", "_run").agg(
        F.first("style").alias("seg_style"),
        F.min("month").alias("valid_from"),
        F.max_by("_next", "month").alias("_after"),
        F.count(F.lit(1)).alias("months"),
    ).select(
        "household_id",
        "seg_style",
        "valid_from",
        F.date_sub(F.col("_after"), 1).alias("valid_to"),
        "months",
    )


def segment_snapshot_gaps(household_segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Households whose snapshots skip months between their first and last."""
    per_household = (
        household_segments.where(F.col("monthUpdatedate") >= F.lit(rules.segments_since))
        .groupBy(_household_number().alias("household_id"))
        .agg(
            F.min("monthUpdatedate").alias("first_month"),
            F.max("monthUpdatedate").alias("last_month"),
            F.count_distinct(F.trunc("monthUpdatedate", "month")).alias("months_present"),
        )
    )
    span = (F.months_between(F.trunc("last_month", "month"), F.trunc("first_month", "month")) + 1).cast("bigint")
    return per_household.withColumn("months_missing", span - F.col("months_present")).where(F.col("months_missing") > 0)
