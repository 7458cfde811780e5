"""Readers for raw files: CRM CSV exports, transcript text files, thread JSON files.

Whole files are read with ``wholetext`` so one file is one row; the file name
comes from the hidden ``_metadata`` column, so no driver-side listing is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.schemas import CRM_LEADS
from leadflow.session import stored


def read_leads_csv(spark: SparkSession, path: str, schema=CRM_LEADS,
                   infer: bool = False) -> DataFrame:
    """CRM export as CSV with a header and quoted commas.

    The declared schema is the default; ``infer=True`` samples the file instead.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_leads_csv_checked(spark: SparkSession, path: str, schema=CRM_LEADS) -> tuple[DataFrame, DataFrame]:
    """A CRM export as (rows, rejects): a line with a value that does not fit its column goes to the rejects as
    ``raw_line``, instead of losing the value."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    lines = stored(reader.option("columnNameOfCorruptRecord", "raw_line").schema(
        T.StructType([*schema, T.StructField("raw_line", T.StringType())])).csv(path))
    return lines.where("raw_line is null").drop("raw_line"), lines.where("raw_line is not null").select("raw_line")


def read_text_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """One row per file: ``file_name``, ``content`` (unchanged), ``modified_at``."""
    df = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"))


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call transcript files (``*.txt``) as call_transcripts rows."""
    return read_text_files(spark, folder, "*.txt")


def read_email_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Thread export files (``*.json``) as email_threads rows (text kept raw)."""
    return (read_text_files(spark, folder, "*.json")
            .withColumnRenamed("content", "raw_json"))


def read_leads_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A JSON array of lead records (one or more files) as scoring input."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
