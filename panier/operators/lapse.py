"""Which households are about to stop shopping."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_years
from ..sources.sinks import stage

FEATURES = ["log_recency", "log_tickets", "log_recent", "log_gap", "overdue"]


def shopping_habits(visits: DataFrame, dates: list[date], horizon: int) -> DataFrame:
    """Each household's habits over the year up to each date, and whether it
    lapsed: no ticket in the `horizon` days after the date.

    visits: (household_id, ticket_id, day). A household without a ticket in
    that year has no row.
    """
    spans = F.array(*(F.struct(F.lit(add_years(t, -1)).alias("after"), F.lit(t).alias("date"), F.lit(t + timedelta(horizon)).alias("end")) for t in dates))
    seen = visits.select("*", F.inline(F.filter(spans, lambda s: (F.col("day") > s["after"]) & (F.col("day") <= s["end"]))))
    past = F.col("day") <= F.col("date")
    habits = seen.groupBy("household_id", "date").agg(
        F.max(F.when(past, F.col("day"))).alias("last_day"),
        F.min(F.when(past, F.col("day"))).alias("first_day"),
        F.count_distinct(F.when(past, F.col("ticket_id"))).alias("tickets"),
        F.count_if(past & (F.col("day") > F.date_sub("date", horizon))).alias("recent"),
        (F.count_if(~past) == 0).cast("double").alias("lapsed"),
    )
    recency = F.datediff("date", "last_day")
    gap = (F.datediff("last_day", "first_day") + 30) / F.col("tickets")
    return habits.where("tickets > 0").select(
        "household_id",
        "date",
        "last_day",
        "tickets",
        "lapsed",
        F.log1p(recency).alias("log_recency"),
        F.log("tickets").alias("log_tickets"),
        F.log1p("recent").alias("log_recent"),
        F.log(gap).alias("log_gap"),
        F.log1p(recency / gap).alias("overdue"),
    )


def household_lapse_risk(facts: DataFrame, as_of: date, horizon: int = 90, periods: int = 4) -> DataFrame:
    """The probability that a household which shopped within a year won't do
    so in the `horizon` days after `as_of`.

    It is learned from the `periods` earlier dates whose horizons follow each
    other up to `as_of`; later days play no part. Where no earlier date has
    households to learn from, it is the share of the year since the last visit.
    """
    visits = stage(facts.where(F.col("household_id").isNotNull() & (F.col("day") <= F.lit(as_of))).select("household_id", "ticket_id", "day").distinct(), "visits")
    now = shopping_habits(visits, [as_of], horizon)
    past = stage(shopping_habits(visits, [as_of - timedelta(horizon * i) for i in range(1, periods + 1)], horizon), "habits")
    if past.isEmpty():
        risk = F.datediff(F.lit(as_of), "last_day") / 366
        return now.select("household_id", "last_day", "tickets", risk.alias("lapse_probability"))
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="lapsed", regParam=1e-4),
    ]
    scored = Pipeline(stages=steps).fit(past).transform(now)
    return scored.select("household_id", "last_day", "tickets", vector_to_array("probability")[1].alias("lapse_probability"))
