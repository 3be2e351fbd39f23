"""Writing result tables.

All tables are Parquet datasets at a path. Table properties (such as the
expiry time of refreshed dimension tables, or the ingestion bound of the last
merge) are kept in a one-row JSON dataset in the table's `_properties` folder,
which Parquet readers skip because of its leading underscore.

Range and partition replacement use Spark's dynamic partition overwrite, so a
rerun of the same range or a restart after a failure leaves one copy of each
partition. Partitions in range that no longer receive rows are overwritten
with an empty file, so they read as empty.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROPERTIES_DIR = "_properties"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    In local mode with no setting, a fresh folder under the system temporary
    directory is registered as the checkpoint folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        import tempfile

        configured = tempfile.mkdtemp(prefix="panier-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder in the workspace for one staged result."""
    return f"{workspace_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a new workspace folder and reads it back.

    This cuts the lineage at a durable copy that survives executor loss and
    lets a job overwrite the tables it read from.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_properties(spark: SparkSession, target: str, props: dict[str, str]) -> None:
    """Writes the table's properties as one JSON file in its `_properties`
    folder, through the table's file system (no Spark job)."""
    hpath, fs = _hadoop_path(spark, f"{target.rstrip('/')}/{PROPERTIES_DIR}/properties.json")
    out = fs.create(hpath, True)
    try:
        out.write(json.dumps({k: str(v) for k, v in props.items()}, sort_keys=True).encode("utf-8"))
    finally:
        out.close()


def read_properties(spark: SparkSession, target: str) -> dict[str, str]:
    hpath, fs = _hadoop_path(spark, f"{target.rstrip('/')}/{PROPERTIES_DIR}/properties.json")
    if not fs.exists(hpath):
        return {}
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return json.loads(text) if text else {}


def expiry_properties(ttl_days: int, now: datetime | None = None) -> dict[str, str]:
    now = now or datetime.now(timezone.utc)
    return {
        "created_at": now.isoformat(),
        "expires_at": (now + timedelta(days=ttl_days)).isoformat(),
    }


def write_clustered(df: DataFrame, by: list[str] | None, keys: list[str]) -> DataFrame:
    """Keeps rows with equal filter keys together: range-partitions on the
    partition column and the keys, then sorts each task's rows by them, so
    each file covers a narrow key range and Parquet statistics skip the rest.
    A hash of the row ends the range key, so rows that share all of these
    keys, such as a busy store's day, can spread over several tasks.
    """
    cols = list(by or []) + list(keys)
    if not cols:
        return df
    return df.repartitionByRange(*cols, F.xxhash64(*df.columns)).sortWithinPartitions(*cols)


def lookup_options(columns: Sequence[str]) -> dict[str, str]:
    """Write options that give each column a Bloom filter in every row group,
    so that a search for single values skips most of a table. Each filter is
    as large as its values need, from 2 KB up to 1 MB."""
    if not columns:
        return {}
    sizes = {"parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.candidates.number": "10"}
    return sizes | {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def write_partitioned(
    df: DataFrame, target: str, by: list[str], cluster_by: list[str] | None = None, lookup_by: Sequence[str] = ()
) -> None:
    """Replaces the table at `target` with `df`, partitioned by the given
    columns. Few tasks share a partition, so it gets few files. The columns of
    `lookup_by` get Bloom filters."""
    out = write_clustered(df, by, cluster_by or [])
    out.write.mode("overwrite").options(**lookup_options(lookup_by)).partitionBy(*by).parquet(target)


def replace_table(
    df: DataFrame,
    target: str,
    ttl_days: int | None = 40,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Replaces the table at `target` with `df`, stamped to expire after
    `ttl_days` days, and returns the table as written."""
    spark = df.sparkSession
    out = write_clustered(df, partition_by, cluster_by or [])
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if ttl_days is not None:
        write_properties(spark, target, expiry_properties(ttl_days, now))
    return read_table(spark, target, df.schema).select(df.columns)


def read_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Reads a table written by these sinks under its declared schema."""
    return spark.read.schema(schema).parquet(target)


def append_rows(df: DataFrame, target: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Creates the typed table if missing, then appends rows by column name."""
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = typed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def ensure_table(spark: SparkSession, target: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Creates an empty typed table at `target` if none exists."""
    try:
        spark.read.schema(schema).parquet(target).limit(0).collect()
        exists = True
    except Exception:
        exists = False
    if not exists:
        empty = spark.createDataFrame([], schema)
        writer = empty.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)


def _partition_literal(value) -> str:
    if isinstance(value, (date, datetime)):
        return value.isoformat()[:10]
    return str(value)


def replace_partitions(
    df: DataFrame,
    target: str,
    schema: StructType,
    partition_col: str,
    scope: Column,
    cluster_by: list[str] | None = None,
    lookup_by: Sequence[str] = (),
) -> DataFrame:
    """Replaces the partitions of `target` whose value satisfies `scope`
    with the rows of `df`, leaving every other partition as it was, and
    returns the table's rows in scope.

    `df` is first staged in the workspace, so it may read `target` itself.
    Partitions that receive rows are replaced by dynamic overwrite; existing
    partitions in scope that receive none are overwritten with an empty file.
    Rerunning with the same rows leaves the same table. The columns of
    `lookup_by` get Bloom filters.
    """
    spark = df.sparkSession
    ensure_table(spark, target, schema, [partition_col])
    staged = stage(df.select([f.name for f in schema.fields]).where(scope), "replace")
    existing = {
        r[0]
        for r in read_table(spark, target, schema).where(scope).select(partition_col).distinct().collect()
    }
    written = {r[0] for r in staged.select(partition_col).distinct().collect()}
    out = write_clustered(staged, [partition_col], cluster_by or [])
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**lookup_options(lookup_by))
        .partitionBy(partition_col)
        .parquet(target)
    )
    empty_schema = StructType([f for f in schema.fields if f.name != partition_col])
    empty = spark.createDataFrame([], empty_schema)
    for value in sorted(existing - written):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_col}={_partition_literal(value)}")
    return read_table(spark, target, schema).where(scope)
