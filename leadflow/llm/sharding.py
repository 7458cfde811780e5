"""Shards ordered along a Hilbert curve through several metadata columns.

Each column is quantised into equally full ranges, which places a row in a cell
of a grid. Rows are put in the order in which a Hilbert curve visits the cells,
and the order is cut into runs of equal length. Neighbours on the curve are
neighbours in every dimension, so each shard covers a small box of the grid, and
minima and maxima let a reader skip most shards for a filter on any of the columns.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.llm.text import column, unpacked, whole_row
from leadflow.session import stored


MAX_BROADCAST = 50_000_000  # bytes; the ranges of more distinct texts are joined by a shuffle


def _sorts_as_number(df: DataFrame, name: str) -> bool:
    """Whether the column is a number, a truth value, a date or a time; others are placed as text."""
    return isinstance(df.schema[name].dataType, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType))


def _number(df: DataFrame, name: str) -> Column:
    """The column as a double that sorts like it."""
    value = column(df, name)
    if isinstance(df.schema[name].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(value.cast("timestamp")).cast("double")
    return value.cast("double")


def _text_ranges(values: DataFrame, n: int, slices: int = 1024) -> DataFrame:
    """The range, 0 to ``n`` - 1, of each distinct text (column ``text``), so that ranges hold about equally many rows.

    Texts are ranked by the rows of all that sort before them. They are counted in slices of the order first,
    found from quantiles of their first bytes, so no task sorts all texts.
    """
    counts = stored(values.where("text is not null").groupBy("text").count())
    head = F.conv(F.rpad(F.substring(F.hex("text"), 1, 14), 14, "0"), 16, 10).cast("double")
    borders = counts.select(F.percentile_approx(head, [i / slices for i in range(1, slices)], 10_000)).first()[0] or []
    listed = F.array(*map(F.lit, sorted(set(borders)))).cast("array<double>")
    sliced = counts.withColumn("slice", F.size(F.filter(listed, lambda b: b < head)))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("slice").agg(F.sum("count").alias("rows")).select(
        "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("slice").orderBy("text").rowsBetween(Window.unboundedPreceding, 0)
    # The middle of a text's own rows counts: a frequent text then takes the range where most of it lies.
    middle = F.col("start") + F.sum("count").over(inside) - F.col("count") / 2
    return sliced.join(F.broadcast(starts), "slice").select("text", F.floor(middle * n / F.col("total")).cast("int").alias("range"))


def _count_below(borders: list[float], value: Column) -> Column:
    """How many of ``borders`` are under ``value``; null for a null value."""
    listed = F.array(*map(F.lit, borders)).cast("array<double>")
    return F.when(value.isNotNull(), F.size(F.filter(listed, lambda b: b < value)))


def _curve(axes: list[str], bits: int) -> tuple[Column, Column]:
    """The place of the cell at coordinates ``axes`` on the Hilbert curve, in two steps.

    The first expression, to be stored as ``turned``, works from the top bit of the
    coordinates down and mirrors or swaps the axes of the cells in one half of the
    cube. The second reads the place from ``turned`` by undoing a Gray code.
    """
    steps = F.array(*[F.struct(F.lit(1 << bit).alias("bit"), F.lit(axis).alias("axis"))
                      for bit in range(bits - 1, 0, -1) for axis in range(len(axes))])

    def turn(x: Column, step: Column) -> Column:
        first, this, below = x[0], F.get(x, step["axis"]), step["bit"] - 1
        upper = this.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(this).bitwiseAND(below)
        return F.transform(x, lambda v, i: F.when(upper, F.when(i == 0, v.bitwiseXOR(below)).otherwise(v))
                           .when((i == 0) | (i == step["axis"]), v.bitwiseXOR(swap)).otherwise(v))

    turned = F.aggregate(steps, F.array(*[F.col(a) for a in axes]), turn)
    gray, x = [], F.lit(0)
    for i in range(len(axes)):
        x = x.bitwiseXOR(F.col("turned")[i])
        gray.append(x)
    flips = reduce(Column.bitwiseXOR, [
        F.when(gray[-1].bitwiseAND(1 << bit) != 0, F.lit((1 << bit) - 1)).otherwise(F.lit(0))
        for bit in range(1, bits)], F.lit(0))
    places = [F.shiftleft(F.shiftright(g.bitwiseXOR(flips), bit).bitwiseAND(1),
                          bit * len(axes) + len(axes) - 1 - i)
              for bit in range(bits) for i, g in enumerate(gray)]
    return turned, reduce(add, places)


def assign_shards(docs: DataFrame, dims: list[str], n_shards: int, id_col: str = "doc_id",
                  bits: int = 4, rows_per_run: int = 100_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (the place in its shard, gapless from 0).

    ``dims`` names the columns to cluster by; each is cut into ``2**bits`` ranges of about equally many rows.
    Numbers, truth values, dates and times sort as such, all else as text.
    Shard sizes differ by one row at most. Nulls sort before all values. Rows of one
    cell follow each other by a hash of their id; equal rows take any of their
    places. If there are fewer rows than shards, some shards stay empty.

    Only counts are ever gathered: one row for each cell of the grid (at most
    ``2**(bits * len(dims))``), from which every cell knows where it starts. A cell
    of many rows is numbered in runs of about ``rows_per_run`` that different tasks
    handle, so one source with a third of all rows takes no longer than others.
    """
    if bits * len(dims) > 14:
        raise ValueError("the grid would have more than 16384 cells; use fewer columns or bits")
    numeric = [_sorts_as_number(docs, d) for d in dims]
    base = docs.select(whole_row(docs), column(docs, id_col).alias("id"), *[
        (_number(docs, d) if is_number else column(docs, d).cast("string")).alias(f"x{i}")
        for i, (d, is_number) in enumerate(zip(dims, numeric))])
    shares = [k / 2**bits for k in range(1, 2**bits)]
    borders = base.select(*[F.percentile_approx(f"x{i}", shares, 10_000) if is_number else F.lit(None)
                            for i, is_number in enumerate(numeric)]).first()
    coords = []
    for i, is_number in enumerate(numeric):
        if is_number:
            place = _count_below(borders[i] or [], F.col(f"x{i}"))
        else:
            ranges = stored(_text_ranges(docs.select(column(docs, dims[i]).cast("string").alias("text")), 2**bits).select(
                F.col("text").alias(f"x{i}"), F.col("range").alias(f"r{i}")))
            size = ranges.agg(F.sum(F.octet_length(f"x{i}") + 50)).first()[0] or 0
            base = base.join(F.broadcast(ranges) if size < MAX_BROADCAST else ranges, f"x{i}", "left")
            place = F.col(f"r{i}")
        coords.append(F.coalesce(place, F.lit(0)).alias(f"c{i}"))
    base = base.select("row", "id", *coords)
    axes = [f"c{i}" for i in range(len(dims))]
    cells = base.groupBy(*axes).agg(F.count("*").alias("n"))
    turned, curve = _curve(axes, bits)
    placed = cells.withColumn("turned", turned).withColumn("curve", curve)
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = stored(placed.select(
        *[F.col(a).alias(f"at_{a}") for a in axes], "curve",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("cell_start"),
        F.sum("n").over(everything).alias("total"),
        F.ceil(F.col("n") / rows_per_run).alias("runs")))
    in_cell = reduce(lambda a, b: a & b, [F.col(a) == F.col(f"at_{a}") for a in axes])
    rows = (base.join(F.broadcast(placed), in_cell)
            .withColumn("tie", F.xxhash64("id"))
            .withColumn("run", F.pmod("tie", "runs")))
    earlier = Window.partitionBy("curve").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("curve", "run").agg(F.count("*").alias("n"))
              .select("curve", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("run_start")))
    numbered = (rows.join(starts, ["curve", "run"])
                .withColumn("at", F.row_number().over(
                    Window.partitionBy("curve", "run").orderBy("tie", "id")) - 1)
                .withColumn("rank", F.col("cell_start") + F.col("run_start") + F.col("at"))
                .withColumn("shard", F.expr(f"int(rank * {n_shards} div total)")))
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return numbered.select(*unpacked(docs.columns, {
        "shard": F.col("shard"), "slot": (F.col("rank") - first).cast("long")}))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, rows in slot order."""
    (assigned.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
