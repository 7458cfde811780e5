"""Parquet scans of the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``{base_dir}/{name}.parquet`` with its declared schema.

    Declaring the schema skips footer inference on every file, and Catalyst
    still prunes columns and pushes filters into the scan.
    """
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
