"""Reading the loyalty source tables.

A `Sources` object names where each table lives. The default layout is one
Parquet dataset per table under a root folder (`<root>/<name>.parquet`); a
catalog table name or any other path can be given per table instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a flat Parquet table with the schema in its files."""
    return spark.read.parquet(path)


def scan_nested(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a Parquet table with struct and array fields under a declared schema."""
    return spark.read.schema(schema).parquet(path)


@dataclass
class Sources:
    """Locations of the source tables of one run."""

    spark: SparkSession
    root: str
    overrides: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.overrides.get(name, f"{self.root.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        path = self.path(name)
        if "/" not in path and "." in path and not path.endswith(".parquet"):
            return self.spark.table(path)
        schema = SOURCE_SCHEMAS.get(name)
        if schema is None:
            return scan_table(self.spark, path)
        return scan_nested(self.spark, path, schema)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
