"""Where the jobs write their tables, and the replace-and-read-back step.

Tables live under the `spark.panier.warehouse` folder when it is set, else
under a `warehouse` folder of the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.rules import DEFAULT_RULES
from ..sources.sinks import replace_table, workspace_dir


def warehouse_dir(spark: SparkSession) -> str:
    root = spark.conf.get("spark.panier.warehouse", None)
    return (root or f"{workspace_dir(spark)}/warehouse").rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def publish(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    ttl_days: int | None = DEFAULT_RULES.table_ttl_days,
) -> DataFrame:
    """Replaces the warehouse table `name` with `df` (partitioned, clustered
    and stamped to expire as asked) and returns the table as stored."""
    return replace_table(df, table_path(df.sparkSession, name), ttl_days, partition_by, cluster_by)
