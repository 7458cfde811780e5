"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``).

    ``root`` is the smallest node of the component. Alternates two steps until
    nothing changes: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours. Paths shrink by about half each time, and the links of a
    node are never gathered: only minima are, which are summed up before the shuffle.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hand_over(both, F.col("b") > F.col("a"))
        links = stored(_hand_over(larger, F.lit(True)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    star = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return star.unionAll(star.select(F.col("root").alias("node"), "root").distinct())


def _hand_over(links: DataFrame, which: Column) -> DataFrame:
    """Links of the chosen neighbours ``b`` of each ``a``, and of ``a``, to the smallest of them all."""
    smallest = links.groupBy(F.col("a").alias("center")).agg(F.min("b").alias("least"))
    smallest = smallest.select("center", F.least("center", "least").alias("least"))
    moved = (links.where(which).join(smallest, F.col("a") == F.col("center"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    own = smallest.select(F.col("center").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(own).where("a != b").distinct()
