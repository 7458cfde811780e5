"""Versioned tables: an upsert leaves alone what it does not concern."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow.sources.store import TableStore


def _mtimes(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files}


def test_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=64)
    assert store.upsert(spark.range(5000).withColumn("v", F.lit("old")), "t", "id") == 5000
    before, files = store.files("t"), _mtimes(tmp_path)
    changes = spark.range(4995, 5005).withColumn("v", F.lit("new"))
    assert store.upsert(changes, "t", "id") == 5005
    after = store.files("t")
    moved = {b for b in after if after[b] != before.get(b)}
    touched = {str(r[0]) for r in changes.select(F.pmod(F.hash("id"), F.lit(64))).distinct().collect()}
    assert moved == touched and 0 < len(moved) <= 10
    assert files.items() <= _mtimes(tmp_path).items()
    got = {r.v: r["count"] for r in store.read("t").groupBy("v").count().collect()}
    assert got == {"old": 4995, "new": 10} and store.read("t").select("id").distinct().count() == 5005


def test_upsert_rules(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=4)
    rows = lambda *r: spark.createDataFrame(list(r), "k string, at int, v string")
    table = lambda: sorted(map(tuple, store.read("t").collect()), key=str)
    store.replace(rows(("a", 1, "x"), (None, 1, "x")), "t")
    store.upsert(rows(("a", 3, "late"), ("a", 2, "early"), (None, 2, "y")), "t", "k", ["at"])
    assert table() == [("a", 3, "late"), (None, 2, "y")]
    store.upsert(rows(("a", 1, "older"), ("b", 1, "z")), "t", "k", ["at"], keep_newer=True)
    assert table() == [("a", 3, "late"), ("b", 1, "z"), (None, 2, "y")]
    assert store.upsert(rows(), "t", "k") == 3 and len(table()) == 3
    store.upsert(rows(("c", 1, "w")).withColumn("extra", F.lit(1)), "t", "k")
    assert {r.k: r.extra for r in store.read("t").collect()} == {"a": None, "b": None, None: None, "c": 1}
    assert store.upsert(rows(), "empty", "k") == 0 and store.read("empty").columns == ["k", "at", "v"]


def test_two_writers_cannot_take_one_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(1), "t")
    with pytest.raises(RuntimeError, match="another job"):
        store._commit("t", 1, {"parts": {}})
    assert store.read("t").count() == 1
