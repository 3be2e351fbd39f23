"""Household-months of app use, kept up to date from the app activity stream.

The stream is filtered to identified opens in the reporting window, joined to
the static user → household reach, and de-duplicated on (household, month).
No watermark drops late activity, so the state holds every household-month of
the two years that are reported. The Parquet file sink appends each new household-month once, and its
commit log with the checkpoint makes a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_years, previous_month_end
from ..functions.rules import DEFAULT_RULES, Rules
from ..operators.households import _identified_user_households
from .sources import read_stream


def app_month_stream(
    activity: DataFrame,
    app_users: DataFrame,
    card_links: DataFrame,
    card_holders: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """New (household, month) pairs from a stream of daily app activity.

    Activity counts however late it arrives. The state holds one entry per
    household and month of the two years that are reported.
    """
    end = previous_month_end(as_of)
    begin = add_years(end, -2)
    opens = activity.where(
        (F.col("appUserStatus") == rules.app_identified_status)
        & (F.col("openAppFlag") == 1)
        & F.col("date").between(F.lit(begin), F.lit(end))
    ).select(F.col("appUserKey").alias("_u"), F.trunc("date", "month").alias("month"))
    reach = _identified_user_households(app_users, card_links, card_holders, rules)
    pairs = opens.join(reach, F.col("_u") == F.col("_user"))
    return pairs.select("household_id", "month").dropDuplicates()


def start_app_months_stream(
    spark: SparkSession,
    activity_path: str,
    app_users: DataFrame,
    card_links: DataFrame,
    card_holders: DataFrame,
    as_of: date,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream appending new household-months to `target`."""
    stream = app_month_stream(
        read_stream(spark, activity_path, "app_activity", max_files_per_trigger),
        app_users,
        card_links,
        card_holders,
        as_of,
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
