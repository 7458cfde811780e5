"""Ranking helpers that never funnel a whole table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], bucket: dict[str, Column],
                bucket_order: list[Column], rank_col: str = "rank", keys: list[str] | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` (which must end in a unique key), or those of each of ``keys``.

    ``bucket`` names expressions over a row that cut the order into stretches:
    sorted by ``bucket_order``, all rows of one bucket come before those of the next.
    Rows are numbered inside their bucket and shifted by the row count of the
    buckets before it. A row's bucket depends on the row alone, so both passes
    agree; the counting pass reads the bucket columns only.
    """
    keyed, keys = df.withColumns(bucket), keys or []
    parts = [*keys, *bucket]
    before = Window.partitionBy(*keys).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(*parts).count()
               .select(*parts, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off")))
    inside = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
    return (keyed.withColumn("_local", inside).join(offsets, parts)
            .withColumn(rank_col, (F.col("_off") + F.col("_local")).cast("int"))
            .drop(*bucket, "_local", "_off"))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most n rows per partition, so no task sees more than its own input.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows per key, numbered from 1.

    A ``row_number() <= k`` filter plans as a partial window group limit before
    the shuffle, so a hot key sends at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (partial aggregation)."""
    cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.min_by(row, rank).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
            .select(*df.columns))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluating it once per row.

    A plain ``where`` on a column derived by heavy expressions (JSON parsing,
    signature checks) is pushed below the projections that derive it, and the
    optimizer then copies those expressions into the predicate, so they run
    twice per row and the plan grows with every copy. Emitting each kept row
    through a one-element generator keeps the condition where it is computed.
    """
    keep = F.when(F.coalesce(condition, F.lit(False)), F.array(F.lit(True))).otherwise(
        F.array().cast("array<boolean>"))
    return df.withColumn("_keep", F.explode(keep)).drop("_keep")
