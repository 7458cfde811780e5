"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC time, adaptive execution with skew-join
# splitting, and last-key-wins for duplicate JSON keys (as Python's json does).
# Stored text takes several times its file size in memory; a join must not gather a table
# on the driver because its file is small.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "8.0",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "leadflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for k, v in JOB_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def run_folder(spark: SparkSession) -> str:
    """A fresh folder name for one run's state and tables.

    Under the shared ``spark.checkpoint.dir`` when the cluster names one; a
    local temporary folder only when running in local mode without it.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/leadflow-run-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="leadflow-run-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for state and tables")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage: later steps read the table, also after losing executors.
    """
    path = f"{run_folder(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
