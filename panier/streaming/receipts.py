"""Continuous ticket facts and store-day revenue from the receipt stream.

Receipts arrive late (up to 45 days after the sale) and are re-sent with a
later arrival time; the latest version of a receipt key wins and exact
repeats count once. Both jobs keep tables keyed by receipt and partitioned by
sale day, and update them per micro-batch with `foreachBatch`:

1. the batch is reduced to the latest version of each key it holds;
2. a key changes when no earlier version was recorded, or the recorded one
   arrived no later than the batch's; earlier versions are looked up in an
   append-only version log (one folder per batch, compacted into periodic
   snapshots);
3. the sale days touched by a changed key, old or new, are rewritten: their
   rows minus the changed keys, plus the changed keys' new rows;
4. the batch's versions are recorded last.

Every step overwrites what the same batch would write, so a batch replayed
after a failure (Spark replays the last uncommitted batch from the
checkpoint) leaves the same tables, with no receipt lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from ..operators import tickets as ticket_ops
from ..operators.receipts import ARRIVAL, KEY, LINES, latest_receipts
from ..sources.schemas import TICKET_FACTS, TOTAL
from ..sources.sinks import ensure_table, read_table, replace_partitions, stage
from .sources import read_stream

VERSION_LOG = StructType(
    [
        StructField("ticket_id", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("day", DateType()),
        StructField("batch", LongType()),
    ]
)

RECEIPT_SUMMARY = StructType(
    [
        StructField("ticket_id", StringType()),
        StructField("store_gln", StringType()),
        StructField("lines", LongType()),
        StructField("revenue", TOTAL),
        StructField("day", DateType()),
    ]
)

STORE_DAY_REVENUE = StructType(
    [
        StructField("store_gln", StringType()),
        StructField("tickets", LongType()),
        StructField("lines", LongType()),
        StructField("revenue", TOTAL),
        StructField("day", DateType()),
    ]
)


class VersionLog:
    """Record of the latest receipt versions applied so far.

    Each batch appends its versions under `deltas/batch=<id>`. Every
    `compact_every` batches the latest version of every key is written as a
    snapshot under `snapshots/upto=<id>`; lookups read the newest snapshot and
    the deltas after it only, so their cost does not grow with the stream's
    age. Folders are only ever added, and a replayed batch overwrites its own.
    """

    def __init__(self, path: str, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots")
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        done = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
        return max(done) if done else None

    def versions(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Every recorded (ticket_id, ingested_at, day) since the newest
        snapshot, the snapshot included; `before_batch` excludes that batch
        and later ones."""
        ensure_table(spark, f"{self.path}/deltas", VERSION_LOG, ["batch"])
        snapshot = self._latest_snapshot(spark)
        deltas = read_table(spark, f"{self.path}/deltas", VERSION_LOG)
        if before_batch is not None:
            deltas = deltas.where(F.col("batch") < before_batch)
        if snapshot is None or (before_batch is not None and snapshot >= before_batch):
            return deltas.select("ticket_id", "ingested_at", "day")
        base = spark.read.schema(StructType(VERSION_LOG.fields[0:3])).parquet(
            f"{self.path}/snapshots/upto={snapshot}"
        )
        return base.unionByName(deltas.where(F.col("batch") > snapshot).select("ticket_id", "ingested_at", "day"))

    def changes(self, batch: DataFrame) -> tuple[DataFrame, DataFrame, list]:
        """What the batch changes: its receipts of every key that changes, in
        all versions it holds; the latest of these versions, as the log records
        them; and the sale days that the change touches (old and new).

        Versions are compared by key, arrival and day alone. The keys that keep
        a later version from an earlier batch are few, so whole receipts are
        neither shuffled nor held in memory to leave those out.
        """
        latest = latest_receipts(batch.select(KEY, ARRIVAL, "creationDate"))
        keys = latest.select(F.col(KEY).alias("ticket_id"), F.col(ARRIVAL).alias("ingested_at"), F.col("creationDate").alias("day"))
        prior = (
            self.versions(batch.sparkSession)
            .join(keys.select("ticket_id"), "ticket_id", "left_semi")
            .groupBy("ticket_id")
            .agg(F.max("ingested_at").alias("_old_at"), F.max_by("day", "ingested_at").alias("_old_day"))
        )
        compared = stage(keys.join(prior, "ticket_id", "left"), "batch-versions")
        changes = F.coalesce(F.col("_old_at").isNull() | (F.col("ingested_at") >= F.col("_old_at")), F.lit(False))
        changed = compared.where(changes)
        days = changed.select("day").union(changed.where(F.col("_old_day").isNotNull()).select("_old_day")).distinct()
        affected = sorted(r[0] for r in days.collect())
        outdated = stage(compared.where(~changes).select(F.col("ticket_id").alias(KEY)), "outdated-receipts")
        rows = batch.where(F.col(KEY).isNotNull()).join(outdated, KEY, "left_anti")
        return rows, changed.where("ticket_id IS NOT NULL").select("ticket_id", "ingested_at", "day"), affected

    def record(self, versions: DataFrame, batch_id: int) -> None:
        versions.write.mode("overwrite").parquet(f"{self.path}/deltas/batch={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(versions.sparkSession, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Writes the latest version of every key recorded up to `batch_id`."""
        all_versions = self.versions(spark, before_batch=batch_id + 1)
        latest = all_versions.groupBy("ticket_id").agg(
            F.max("ingested_at").alias("ingested_at"), F.max_by("day", "ingested_at").alias("day")
        )
        latest.write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={batch_id}")


def _rewrite_days(target: str, schema: StructType, changed_keys: DataFrame, new_rows: DataFrame, days: list, cluster_by=None) -> None:
    """Replaces the given sale days of a receipt-keyed table: old rows minus
    the changed receipts, plus their new rows."""
    spark = new_rows.sparkSession
    ensure_table(spark, target, schema, ["day"])
    scope = F.col("day").isin(days)
    kept = read_table(spark, target, schema).where(scope).join(changed_keys, "ticket_id", "left_anti")
    replace_partitions(kept.unionByName(new_rows.select(kept.columns)), target, schema, "day", scope, cluster_by)


class TicketFactsUpdater:
    """foreachBatch handler keeping the ticket fact table equal to the facts
    of the latest version of every receipt received."""

    def __init__(
        self,
        state_dir: str,
        target: str,
        stores: DataFrame,
        barcodes: DataFrame,
        activities: DataFrame,
        card_households: DataFrame,
        compact_every: int = 50,
    ):
        self.log = VersionLog(f"{state_dir.rstrip('/')}/versions", compact_every)
        self.target = target
        self.dims = (stores, barcodes, activities, card_households)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, versions, days = self.log.changes(batch)
        if not days:
            return
        stores, barcodes, activities, card_hh = self.dims
        facts = ticket_ops.ticket_facts(rows, stores, barcodes, activities, card_hh)
        _rewrite_days(self.target, TICKET_FACTS, versions.select("ticket_id"), facts, days, ["channel", "region", "store"])
        self.log.record(versions, batch_id)


def receipt_summary(latest: DataFrame, rules_line_type: str = "N") -> DataFrame:
    """Per receipt version: its store, day, normal lines and their revenue."""
    normal = F.filter(LINES, lambda x: x["saleTransactionLineTypeCode"] == F.lit(rules_line_type))
    amounts = F.filter(F.transform(normal, lambda x: x["saleAmountWithTax"]), lambda a: a.isNotNull())
    revenue = F.when(
        F.size(amounts) > 0,
        F.aggregate(amounts, F.lit(0).cast(TOTAL), lambda acc, a: (acc + a).cast(TOTAL)),
    )
    return latest.select(
        F.col(KEY).alias("ticket_id"),
        F.col("deliveryPlaceFunctionGlnKey").alias("store_gln"),
        F.coalesce(F.size(normal), F.lit(0)).cast("bigint").alias("lines"),
        revenue.alias("revenue"),
        F.col("creationDate").alias("day"),
    ).withColumn("lines", F.greatest("lines", F.lit(0)).cast("bigint"))


def store_day_revenue(summary: DataFrame) -> DataFrame:
    """Receipts, normal lines and revenue per store GLN and sale day."""
    return summary.groupBy("store_gln", "day").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )


class StoreDayRevenueUpdater:
    """foreachBatch handler keeping per store and day revenue over the latest
    receipt versions; a late or re-sent receipt rewrites only its days."""

    def __init__(self, state_dir: str, target: str, compact_every: int = 50):
        state = state_dir.rstrip("/")
        self.log = VersionLog(f"{state}/versions", compact_every)
        self.summary_path = f"{state}/receipt_summary"
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, versions, days = self.log.changes(batch)
        if not days:
            return
        summary = receipt_summary(latest_receipts(rows))
        _rewrite_days(self.summary_path, RECEIPT_SUMMARY, versions.select("ticket_id"), summary, days)
        scope = F.col("day").isin(days)
        totals = store_day_revenue(read_table(spark, self.summary_path, RECEIPT_SUMMARY).where(scope))
        ensure_table(spark, self.target, STORE_DAY_REVENUE, ["day"])
        replace_partitions(totals, self.target, STORE_DAY_REVENUE, "day", scope)
        self.log.record(versions, batch_id)


def start_ticket_facts_stream(
    spark: SparkSession,
    receipts_path: str,
    target: str,
    checkpoint: str,
    stores: DataFrame,
    barcodes: DataFrame,
    activities: DataFrame,
    card_households: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream that maintains the ticket fact table at `target`."""
    updater = TicketFactsUpdater(f"{checkpoint.rstrip('/')}/state", target, stores, barcodes, activities, card_households)
    writer = (
        read_stream(spark, receipts_path, "sale_receipts", max_files_per_trigger)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_store_day_revenue_stream(
    spark: SparkSession,
    receipts_path: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream that maintains daily revenue per store GLN."""
    updater = StoreDayRevenueUpdater(f"{checkpoint.rstrip('/')}/state", target)
    writer = (
        read_stream(spark, receipts_path, "sale_receipts", max_files_per_trigger)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
