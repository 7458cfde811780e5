"""A folder of versioned Parquet tables with replace and keyed upsert.

Every write goes to a fresh folder. A version is a small file that lists the folders which
make up the table; creating it commits the write, so readers never see a half-written
version and what an interrupted write left is no hindrance.

A table that is upserted is laid out in buckets by the hash of its key. An upsert reads and
writes only the buckets that its rows fall into; the new version takes the folders of all
others from the one before.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})\.json$")
_BUCKET = "key_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class TableStore:
    """Named tables under one root folder (local, HDFS or object store).

    ``buckets`` is the number of buckets of tables that are first upserted by this store. More
    of them make small upserts cheaper and the files of small tables smaller.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def versions(self, name: str) -> list[int]:
        fs, path = _fs(self.spark, f"{self.root}/{name}/versions")
        if not fs.exists(path):
            return []
        found = (_VERSION.match(status.getPath().getName()) for status in fs.listStatus(path))
        return sorted(int(m.group(1)) for m in found if m)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _version_file(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/versions/v{version:06d}.json"

    def _latest(self, name: str) -> tuple[int, dict | None]:
        """The last version and what it consists of."""
        versions = self.versions(name)
        if not versions:
            return 0, None
        fs, path = _fs(self.spark, self._version_file(name, versions[-1]))
        stream = fs.open(path)
        try:
            return versions[-1], json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def files(self, name: str) -> dict[str, str]:
        """The folder of each bucket of the current version; one folder if it has no buckets."""
        return {bucket: part["path"] for bucket, part in (self._latest(name)[1] or {"parts": {}})["parts"].items()}

    def read(self, name: str) -> DataFrame:
        _, table = self._latest(name)
        if table is None:
            raise FileNotFoundError(f"table {name} has no committed version")
        return self._read(table, table["parts"])

    def _read(self, table: dict, buckets) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        paths = [table["parts"][b]["path"] for b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _commit(self, name: str, version: int, table: dict) -> int:
        """Makes the version visible; fails if another writer has taken its number. Returns the rows of the table."""
        fs, path = _fs(self.spark, self._version_file(name, version))
        try:
            out = fs.create(path, False)
        except Exception as error:
            raise RuntimeError(f"version {version} of table {name} was written by another job; repeat the write") from error
        out.write(json.dumps(table).encode())
        out.close()
        return sum(part["rows"] for part in table["parts"].values())

    def _fresh(self, name: str) -> str:
        return f"{self.root}/{name}/data/{uuid.uuid4().hex}"

    def replace(self, df: DataFrame, name: str) -> int:
        """Write ``df`` as the new version of ``name``; returns rows written."""
        version, path = self._latest(name)[0] + 1, self._fresh(name)
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return self._commit(name, version, {
            "schema": df.schema.jsonValue(), "keys": [], "buckets": 0, "parts": {"all": {"path": path, "rows": rows}}})

    def _write_buckets(self, df: DataFrame, name: str, bucket: Column) -> dict[str, dict]:
        """Writes rows by bucket; returns the folder and the rows of each bucket that has any.

        Rebalancing gives a small bucket one file and spreads a large one over tasks.
        """
        path = self._fresh(name)
        df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        try:
            written = self.spark.read.parquet(path).groupBy(_BUCKET).count().collect()  # a row for each bucket
        except PySparkException:  # no rows, no files with a schema
            written = []
        return {str(b): {"path": f"{path}/{_BUCKET}={b}", "rows": rows} for b, rows in written}

    def upsert(self, updates: DataFrame, name: str, key: list[str] | str,
               order: list[str] | None = None, keep_newer: bool = False) -> int:
        """Replace rows of ``name`` whose key occurs in ``updates``.

        Within ``updates`` the row that sorts last by ``order`` wins for each
        key. With ``keep_newer`` a stored row that sorts after it stays. Creates the
        table if absent. Returns the rows in the new version. Nulls in a key are equal.

        A table that was written by :meth:`replace`, or upserted by another key, is rewritten
        as a whole once.
        """
        keys = [key] if isinstance(key, str) else list(key)
        version, table = self._latest(name)
        kept_layout = table is not None and table["keys"] == keys
        n = table["buckets"] if kept_layout else self.buckets
        bucket = F.pmod(F.hash(*keys), F.lit(n))
        latest = latest_per_key(updates, keys, order) if order else updates
        new = self._write_buckets(latest, name, bucket)
        schema = latest.schema
        if table is not None and new:
            touched = [b for b in table["parts"] if b in new or not kept_layout]
            old = self._read(table, touched)
            changed = self.spark.read.schema(schema).parquet(*[part["path"] for part in new.values()])
            if keep_newer:
                merged = latest_per_key(old.unionByName(changed, allowMissingColumns=True), keys, order)
            else:
                ids = changed.select(*[F.col(k).alias(f"new_{k}") for k in keys])
                same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys]
                merged = old.join(ids, same, "left_anti").unionByName(changed, allowMissingColumns=True)
            new, schema = self._write_buckets(merged, name, bucket) if touched else new, merged.schema
        elif table is not None:
            new, schema, n, keys = {}, T.StructType.fromJson(table["schema"]), table["buckets"], table["keys"]
        untouched = table["parts"] if table is not None and (kept_layout or not new) else {}
        return self._commit(name, version + 1, {
            "schema": schema.jsonValue(), "keys": keys, "buckets": n, "parts": untouched | new})

    def append(self, df: DataFrame, name: str, writer: str, batch: int) -> int:
        """Adds rows without touching those that are there; returns the rows of the table.

        ``writer`` and the number of its ``batch`` name the write. One that is repeated after a failure
        adds nothing.
        """
        version, table = self._latest(name)
        if table is None:
            table = {"schema": df.schema.jsonValue(), "keys": [], "buckets": 0, "parts": {}}
        part = f"{writer}/{batch}"
        if part in table["parts"]:
            return sum(p["rows"] for p in table["parts"].values())
        path = self._fresh(name)
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        added = {part: {"path": path, "rows": rows}}
        return self._commit(name, version + 1, table | {"keys": [], "buckets": 0, "parts": table["parts"] | added})

    def publish_view(self, df: DataFrame, name: str) -> None:
        """Expose a stage as a session view (not materialised)."""
        df.createOrReplaceTempView(name)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    ``max_by`` over a struct aggregates partially before the shuffle, so a key
    that holds a large share of the rows still reduces to one row per map task
    instead of landing whole in one reducer.
    """
    cols = [c for c in df.columns if c not in keys]
    if not cols:
        return df.dropDuplicates(keys)
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(row, rank).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
            .select(*df.columns))
