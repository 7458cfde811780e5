"""Removal of lines that many documents share (headers, footers, boilerplate).

Every line is normalised and hashed, the distinct documents of each hash are
counted, and lines over the threshold are dropped from all documents but one.
Texts are put together again from the positions of the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import SPACE, ascii_lower, column, let, unpacked, whole_row
from leadflow.session import stored


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line that is long enough: document, position, 128-bit hash of its key."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("pos", "line"))
            .where(F.char_length("line") >= min_chars)
            .select("id", "text_hash", "pos", F.btrim("line", F.lit(SPACE)).alias("line"))
            .where(F.char_length("line") >= min_chars)
            .select("id", "text_hash", "pos", ascii_lower(F.col("line")).alias("key"))
            .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit("line"), "key").alias("h2")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines end at ``\\n``. Two lines are the same if they agree after trimming
    ASCII white space and lower-casing A-Z; only keys of ``min_chars`` characters
    or more count. The document with the largest id keeps its copies. Adds
    ``n_lines`` (before dropping) and ``n_dropped``; they replace input columns of
    those names.

    A null text is one empty line and stays null. Rows that share an id are one
    document for the count, and each row loses its own lines. Rows without an id
    count as one document together, which keeps a line only if no other has it.
    A document that loses every line keeps an empty text.

    A line in a third of all documents makes a third of the joined rows; the
    table of shared lines is stored first, so that Spark can see its size and
    either broadcast it or split the hot hash over many tasks.
    """
    base = docs.select(whole_row(docs), column(docs, id_col).alias("id"),
                       column(docs, text_col).alias("text"))
    lines = _keyed_lines(base, min_chars)
    anonymous = F.max(F.col("id").isNull().cast("int"))
    shared = stored(lines.groupBy("h1", "h2")
                    .agg((F.count_distinct("id") + anonymous).alias("n_docs"),
                         F.max("id").alias("keeper"))
                    .where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"))
    dropped = (lines.join(shared, ["h1", "h2"])
               .where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
               .agg(F.collect_set("pos").alias("dropped")))
    joined = base.withColumn("text_hash", F.xxhash64("text")).join(
        dropped, F.col("id").eqNullSafe(F.col("drop_id"))
        & (F.col("text_hash") == F.col("drop_hash")), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")

    def rest(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    return joined.select(*unpacked(docs.columns, {
        text_col: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(let(lines, rest)),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }))
