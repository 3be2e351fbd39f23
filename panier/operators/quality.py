"""Referential checks that explain duplicated sales downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def activity_interval_overlaps(activities: DataFrame) -> DataFrame:
    """Pairs of distinct activity rows of one chain and department whose
    closed date intervals share at least one day, smaller row first.

    Rows are ordered by (begin, end, flag with NULL last). Of two overlapping
    rows, the later one begins within the earlier one, so each row meets only
    those that cover the year of its begin, and each pair appears once.
    Intervals without an end in sight are followed up to the last begin. A
    row repeated in the table counts as one.
    """
    rows = activities.where(F.col("beginDate") <= F.col("endDate")).select(
        F.col("chainTypeKey").alias("chain"),
        F.col("departmentKey").alias("department"),
        F.col("beginDate").alias("begin"),
        F.col("endDate").alias("end"),
        F.col("peripheralActivityFlag").alias("flag"),
    ).distinct()
    last = rows.select(F.max("begin")).scalar()
    a, b = (rows.select([F.col(c).alias(f"{c}_{side}") for c in rows.columns]) for side in "ab")
    covered = a.withColumn("year", F.explode(F.sequence(F.year("begin_a"), F.year(F.least(F.col("end_a"), last)))))

    def rank(side: str) -> Column:
        return F.struct(f"begin_{side}", f"end_{side}", F.coalesce(F.col(f"flag_{side}").cast("int"), F.lit(2)))

    pairs = covered.join(
        b,
        (F.col("chain_a") == F.col("chain_b"))
        & (F.col("department_a") == F.col("department_b"))
        & (F.col("year") == F.year("begin_b"))
        & (F.col("begin_b") <= F.col("end_a"))
        & (rank("a") < rank("b")),
    )
    overlap = F.datediff(F.least("end_a", "end_b"), F.greatest("begin_a", "begin_b")) + 1
    return pairs.select(
        F.col("chain_a").alias("chain"),
        F.col("department_a").alias("department"),
        "begin_a",
        "end_a",
        "flag_a",
        "begin_b",
        "end_b",
        "flag_b",
        overlap.cast("int").alias("overlap_days"),
    )
