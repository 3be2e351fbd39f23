"""Streaming reads of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SOURCE_SCHEMAS


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, or a glob
    that matches exactly the one file when the table is a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a source table as a stream of new files under its declared schema.

    `max_files_per_trigger` bounds each micro-batch, and with it the size of
    everything a batch broadcasts.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
