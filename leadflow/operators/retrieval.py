"""Stand-in embeddings and exact cosine retrieval over the chunk index.

The default encoder counts word tokens into ``dim`` MD5 buckets. Tokenising and
hashing run in the JVM; only the final bucket count (``numpy.bincount``) runs in
Python, over whole Arrow batches.

A lead's query needs no dense vector: with ``qb`` its list of token buckets (repeats
kept), ``q . c = sum(c[b] for b in qb)`` and ``|q|^2`` counts bucket collisions
among its own tokens. So scoring a chunk against a query costs one array lookup
per query token.

* Corpus-wide search scores every chunk where it is read, by matrix products with a block of
  queries that each task holds. Only the best k of each task and query are shuffled.
* Approximate search does the same for the few cells of a laid-out index that the queries concern.
* Per-lead search is an equi-join on ``lead_id`` that pairs each chunk with its
  own lead's single query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.text import excerpt, let, sanitize, ustrip
from leadflow.operators.ranking import top_k_per_key
from leadflow.session import stored

DIM = 384
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
BUYING_INTENT_QUERY = "lead context signals buying intent objections sentiment"
NO_SCORING_CONTEXT = "  No transcript or context available for this lead."


def tokens(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), F.lit(0))


def token_buckets(text: Column, dim: int = DIM) -> Column:
    """Bucket of each token: first 8 hex digits of its MD5, as unsigned int, mod dim."""
    return F.transform(tokens(text), lambda w: F.pmod(
        F.conv(F.substr(F.md5(w), F.lit(1), F.lit(8)), 16, 10).cast("bigint"),
        F.lit(dim)).cast("int"))


def _bincount_udf(dim: int):
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def bincount(buckets: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(buckets)), pc.fill_null(pc.list_value_length(buckets), 0))
        counts = np.bincount(rows * dim + buckets.flatten().to_numpy(), minlength=len(buckets) * dim)
        return pa.ListArray.from_arrays(np.arange(len(buckets) + 1, dtype=np.int32) * dim, counts.astype(np.float32))
    return bincount


def _encoder_udf(factory: Callable[[], Callable[[list[str]], list]], batch: int):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()  # loaded once per task
        for s in texts:
            values = s.fillna("").tolist()
            out = []
            for i in range(0, len(values), batch):
                out.extend(model(values[i:i + batch]))
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in out])
    return encode


def embed_column(text: Column, dim: int = DIM, encoder_factory=None, batch: int = 64) -> Column:
    """A vector per text: hashed word counts, or a caller-supplied encoder.

    ``encoder_factory`` returns a ``list[str] -> list[vector]`` callable; it is
    called once per task and fed ``batch`` texts at a time.
    """
    if encoder_factory is None:
        return _bincount_udf(dim)(token_buckets(text, dim))
    return _encoder_udf(encoder_factory, batch)(text)


def embed_chunks(chunks: DataFrame, dim: int = DIM, encoder_factory=None) -> DataFrame:
    return chunks.withColumn("embedding", embed_column(F.col("text"), dim, encoder_factory))


def vector_norm(emb: Column) -> Column:
    return F.sqrt(F.aggregate(emb, F.lit(0.0).cast("double"),
                              lambda acc, v: acc + v.cast("double") * v.cast("double")))


def query_norm(qb: Column) -> Column:
    """|q| for a query given as its token-bucket list."""
    def norm(q: Column) -> Column:
        return F.sqrt(F.aggregate(q, F.lit(0).cast("bigint"),
                                  lambda acc, b: acc + F.size(F.filter(q, lambda x: x == b)))
                      .cast("double"))
    return let(qb, norm)


def dot_with_buckets(emb: Column, qb: Column) -> Column:
    def dot(e: Column) -> Column:
        return F.aggregate(qb, F.lit(0.0).cast("double"),
                           lambda acc, b: acc + F.element_at(e, b + 1).cast("double"))
    return let(emb, dot)


def cosine(dot: Column, qnorm: Column, cnorm: Column) -> Column:
    """Cosine rounded to 9 decimals; 0 when either vector is all zero."""
    ok = (qnorm > 0) & (cnorm > 0)
    return F.round(F.when(ok, dot / (qnorm * cnorm)).otherwise(F.lit(0.0)), 9)


def hit_order() -> list[Column]:
    """Hits rank by score descending, then chunk id ascending."""
    return [F.desc("score"), F.asc("chunk_id")]


HITS = "query_id int, chunk_id string, lead_id string, source string, score double"


def _vectors(column: pa.Array, dim: int) -> np.ndarray:
    """A matrix with a row for each vector, whether they are lists or written by :func:`write_cells`."""
    if not pa.types.is_struct(column.type):
        return np.asarray(column.flatten(), np.float64).reshape(len(column), dim)
    places, values = column.flatten()
    rows = np.repeat(np.arange(len(column)), pc.binary_length(places).to_numpy() // 4)
    matrix = np.zeros((len(column), dim))
    matrix[rows, np.frombuffer(b"".join(places.to_pylist()), np.int32)] = np.frombuffer(b"".join(values.to_pylist()), np.float32)
    return matrix


def _best_hits(ids: list[int], vectors: np.ndarray, k: int):
    """Finds the best ``k`` chunks of a task for each query, by one matrix product for each batch of chunks."""
    query_norms = np.linalg.norm(vectors, axis=1)[:, None]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            chunks = _vectors(batch.column(3), vectors.shape[1])
            norms = query_norms * np.linalg.norm(chunks, axis=1)
            scores = np.round(np.divide(vectors @ chunks.T, norms, out=np.zeros_like(norms), where=norms > 0), 9)
            order = np.argsort(np.array(batch.column(0).to_pylist(), object), kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            rows, queries = [], []
            for i, row in enumerate(scores):
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                found = np.append(above, equal[np.argsort(place[equal])[:k - len(above)]])
                rows.append(found)
                queries.append(np.full(len(found), i))
            rows, queries = np.concatenate(rows), np.concatenate(queries)
            new = pa.Table.from_batches([batch.select([0, 1, 2])]).take(pa.array(rows)).append_column(
                "query", pa.array(queries)).append_column("score", pa.array(scores[queries, rows]))
            both = new if held is None else pa.concat_tables([held, new])
            both = both.sort_by([("query", "ascending"), ("score", "descending"), ("chunk_id", "ascending")])
            query = both.column("query").to_numpy()
            held = both.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))
        if held is not None:
            of = pa.array(ids, pa.int32()).take(held.column("query").combine_chunks())
            yield from pa.table([of, *(held.column(c) for c in ("chunk_id", "lead_id", "source", "score"))],
                                ["query_id", "chunk_id", "lead_id", "source", "score"]).to_batches()
    return search


def embed_queries(queries: DataFrame, dim: int = DIM, encoder_factory=None) -> DataFrame:
    return queries.select(F.col("query_id").cast("int").alias("query_id"),
                          embed_column(F.col("query_text"), dim, encoder_factory).alias("vector"))


def semantic_search(index: DataFrame, queries: DataFrame, k: int = 5, dim: int = DIM,
                    queries_per_pass: int = 1_000, encoder_factory=None) -> DataFrame:
    """The ``k`` chunks closest to each query over the whole index.

    ``queries`` has ``query_id`` and ``query_text``. Returns query_id, rank,
    chunk_id, lead_id, source, score. Each pass over the index answers a block of
    queries, whose vectors go to every task; only the best of each task are shuffled.
    """
    asked = embed_queries(queries, dim, encoder_factory)
    passes = 1 + queries.count() // queries_per_pass
    chunks = index.select(F.col("id").alias("chunk_id"), "lead_id", "source", "embedding")

    def search(number: int) -> DataFrame:
        block = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).collect()  # one block
        if not block:
            return chunks.limit(0).select(F.lit(0).alias("query_id"), "chunk_id", "lead_id", "source", F.lit(0.0).alias("score"))
        vectors = np.array([r.vector for r in block], np.float64)
        return chunks.mapInArrow(_best_hits([r.query_id for r in block], vectors, k), HITS)

    hits = top_k_per_key(reduce(DataFrame.unionByName, map(search, range(passes))), ["query_id"], hit_order(), k)
    return hits.select("query_id", F.col("rank").cast("int"), "chunk_id", "lead_id", "source", "score")


def strongest(vector: Column, n: int) -> Column:
    """The cells of a vector: its ``n`` components of largest size, as 1, 2, ... or, where negative, -1, -2, ...

    An all-zero vector has none.
    """
    parts = F.filter(F.transform(vector, lambda x, i: F.struct(
        (-F.abs(x)).alias("size"), (F.when(x < 0, -1).otherwise(1) * (i + 1)).alias("cell"))), lambda p: p["size"] < 0)
    return F.transform(F.slice(F.array_sort(parts), 1, n), lambda p: p["cell"])


CELLS = "id string, lead_id string, source string, embedding struct<places: binary, values: binary>, cells array<int>"


def _with_cells(cells_per_chunk: int):
    """Finds the cells of each chunk as :func:`strongest` does, and keeps only the non-zero components of its vector."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = np.asarray(batch.column(3).flatten(), np.float32).reshape(n, -1)
            rows, places = np.nonzero(vectors)
            values = vectors[rows, places]
            ends = np.append(0, np.cumsum(np.bincount(rows, minlength=n)))
            packed = [pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(x)])
                      for x in (places.astype(np.int32), values)]
            cells = np.where(values < 0, -1, 1) * (places + 1)
            order = np.lexsort((cells, -np.abs(values), rows))
            best = order[np.arange(len(order)) - ends[rows] < cells_per_chunk]
            cells = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(np.bincount(rows[best], minlength=n))).astype(np.int32), cells[best].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.StructArray.from_arrays(packed, ["places", "values"]), cells],
                ["id", "lead_id", "source", "embedding", "cells"])
    return find


def write_cells(index: DataFrame, path: str, cells_per_chunk: int = 10) -> None:
    """Lays the index out in cells, one folder each, for :func:`approx_search`.

    A chunk lies in the cell of each of its strongest components. Cells that many chunks share
    are split over files. Chunks with an all-zero vector lie in cell 0. As a chunk is written
    several times, its vector takes the space of its non-zero components only.
    """
    chunks = index.select("id", "lead_id", "source", "embedding").mapInArrow(_with_cells(cells_per_chunk), CELLS)
    (chunks.select("id", "lead_id", "source", "embedding", F.explode(
        F.when(F.size("cells") > 0, F.col("cells")).otherwise(F.array(F.lit(0)))).alias("cell"))
     .hint("rebalance", "cell").write.partitionBy("cell").parquet(path))


def chosen_cells(path: str, queries: DataFrame, probes: int = 24, dim: int = DIM, encoder_factory=None) -> DataFrame:
    """The rows of the cells that the queries' own strongest components name. Other folders are not read."""
    asked = embed_queries(queries, dim, encoder_factory)
    cells = [r.cell for r in asked.select(F.explode(strongest(F.col("vector"), probes)).alias("cell")).distinct().collect()]
    return queries.sparkSession.read.parquet(path).where(F.col("cell").isin(cells))  # at most 2 * dim cells


def approx_search(index: DataFrame, path: str, queries: DataFrame, k: int = 5, cells_per_chunk: int = 10,
                  probes: int = 24, dim: int = DIM, encoder_factory=None) -> DataFrame:
    """As :func:`semantic_search`, but looks only at chunks that share a strong component with a query.

    ``path`` is where :func:`write_cells` has put the ``index``. Scores are exact; a hit is missed if all that
    it shares with the queries is weak in it. Queries that find fewer than ``k`` chunks this way search the whole
    index.
    """
    near = chosen_cells(path, queries, probes, dim, encoder_factory)
    # A chunk occurs once for each of its cells, so this many rows hold k different ones.
    found = semantic_search(near, queries, k * cells_per_chunk, dim, encoder_factory=encoder_factory).drop("rank")
    hits = stored(top_k_per_key(found.dropDuplicates(["query_id", "chunk_id"]), ["query_id"], hit_order(), k))
    full = hits.groupBy("query_id").count().where(F.col("count") >= k)
    rest = queries.join(full, "query_id", "left_anti")
    hits = hits.select("query_id", F.col("rank").cast("int"), "chunk_id", "lead_id", "source", "score")
    if rest.isEmpty():
        return hits
    return hits.join(full, "query_id", "left_semi").unionByName(
        semantic_search(index, rest, k, dim, encoder_factory=encoder_factory))


def for_each_group(queries: DataFrame, busy: DataFrame) -> DataFrame:
    """A copy of a lead's query for each of the ``groups`` that ``busy`` gives the lead; one if it gives none."""
    last = F.coalesce("groups", F.lit(1)) - 1
    return queries.join(busy, "lead_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), last))).drop("groups")


def search_by_lead(index: DataFrame, queries: DataFrame, k: int = 5,
                   dim: int = DIM, spread: int = 16, busy_from: int = 1_000) -> DataFrame:
    """The ``k`` closest chunks among each lead's own chunks.

    ``queries`` has ``lead_id`` and ``query_text`` (one per lead). Returns
    lead_id, rank, chunk_id, score, text.

    The chunks of a lead that has ``busy_from`` or more are dealt over ``spread`` groups, each with a copy of the
    lead's query. The best of each group are ranked again, so a lead with a third of all chunks keeps many tasks busy.
    Queries are never gathered in one place: their token lists take far more memory than the leads' stored texts.
    """
    own = index.where(F.col("lead_id").isNotNull())
    # At most one lead for every busy_from chunks.
    busy = F.broadcast(own.groupBy("lead_id").count().where(F.col("count") >= busy_from).select("lead_id", F.lit(spread).alias("groups")))
    q = queries.select("lead_id", token_buckets(F.col("query_text"), dim).alias("qb")).select(
        "lead_id", "qb", query_norm(F.col("qb")).alias("qnorm"))
    q = for_each_group(q, busy)
    c = own.join(busy, "lead_id", "left").select(
        F.col("id").alias("chunk_id"), "lead_id", "embedding", "text",
        F.pmod(F.hash("id"), F.coalesce("groups", F.lit(1))).alias("part"))
    scored = c.join(q.hint("shuffle_hash"), ["lead_id", "part"]).select(
        "lead_id", "part", "chunk_id", "text",
        cosine(dot_with_buckets(F.col("embedding"), F.col("qb")), F.col("qnorm"),
               vector_norm(F.col("embedding"))).alias("score"))
    best = top_k_per_key(scored, ["lead_id", "part"], hit_order(), k).drop("rank", "part")
    hits = top_k_per_key(best, ["lead_id"], hit_order(), k)
    return hits.select("lead_id", F.col("rank").cast("int"), "chunk_id", "score", "text")


def search_fixed_query(index: DataFrame, query_text: str, k: int = 5,
                       dim: int = DIM) -> DataFrame:
    """Each lead's ``k`` chunks closest to one fixed query (constant-folded)."""
    qb = token_buckets(F.lit(query_text), dim)
    scored = index.select(
        "lead_id", F.col("id").alias("chunk_id"), "text",
        cosine(dot_with_buckets(F.col("embedding"), qb), query_norm(qb),
               vector_norm(F.col("embedding"))).alias("score"))
    hits = top_k_per_key(scored, ["lead_id"], hit_order(), k)
    return hits.select("lead_id", F.col("rank").cast("int"), "chunk_id", "score", "text")


def join_ranked(hits: DataFrame, key: str, render: Callable[[Column, Column], Column],
                sep: str, out: str = "context") -> DataFrame:
    """Concatenate each key's hits in rank order (at most k per key)."""
    items = F.array_sort(F.collect_list(F.struct("rank", "text")))
    return hits.groupBy(key).agg(
        F.array_join(F.transform(items, lambda h: render(h["rank"], h["text"])), sep).alias(out),
        F.count(F.lit(1)).cast("int").alias("n_chunks"))


def lead_buying_context(index: DataFrame, leads: DataFrame, k: int = 5) -> DataFrame:
    """Each lead's k chunks closest to the buying-intent query, joined in rank order."""
    hits = search_fixed_query(index, BUYING_INTENT_QUERY, k)
    ctx = join_ranked(hits, "lead_id", lambda r, t: t, "\n---\n")
    return (leads.select("lead_id").join(ctx, "lead_id", "left")
            .select("lead_id", F.coalesce("context", F.lit("")).alias("context"),
                    F.coalesce("n_chunks", F.lit(0)).alias("n_chunks")))


def scoring_queries(leads: DataFrame) -> DataFrame:
    """Query text per lead: company, title and notes joined by spaces."""
    text = F.concat(F.coalesce("company_name", F.lit("")), F.lit(" "),
                    F.coalesce("job_title", F.lit("")), F.lit(" "),
                    F.coalesce("notes", F.lit("")))
    return leads.select("lead_id", text.alias("query_text"))


def scoring_context(index: DataFrame, leads: DataFrame, k: int = 5) -> DataFrame:
    """The numbered context block of each lead's scoring prompt."""
    hits = search_by_lead(index, scoring_queries(leads), k)
    ctx = join_ranked(hits, "lead_id",
                      lambda r, t: F.concat(F.lit("  ["), r.cast("string"), F.lit("] "), ustrip(t)),
                      "\n\n")
    return (leads.select("lead_id").join(ctx, "lead_id", "left")
            .select("lead_id", F.coalesce("context", F.lit(NO_SCORING_CONTEXT)).alias("context")))


def analyst_context(index: DataFrame, lead_ids: DataFrame, k: int = 3) -> DataFrame:
    """The analyst step's context: each lead's k closest own chunks, sanitised."""
    queries = lead_ids.select("lead_id",
                              F.concat(F.lit("lead context for "), F.col("lead_id")).alias("query_text"))
    hits = search_by_lead(index, queries, k)
    ctx = join_ranked(hits, "lead_id",
                      lambda r, t: F.concat(F.lit("Chunk "), r.cast("string"), F.lit(": "),
                                            sanitize(t, drop_backslash=True)),
                      "\n---\n")
    fallback = F.concat(F.lit("No transcript context found for lead_id: "), F.col("lead_id"))
    return (lead_ids.select("lead_id").join(ctx, "lead_id", "left")
            .select("lead_id", F.coalesce("context", fallback).alias("context")))


def leads_by_signal(hits: DataFrame, index: DataFrame, n: int = 10,
                    excerpt_chars: int = 200) -> DataFrame:
    """Distinct leads among each query's hits, in hit order, with an excerpt."""
    keyed = hits.where(F.col("lead_id").isNotNull() & (F.col("lead_id") != ""))
    first = top_k_per_key(keyed, ["query_id", "lead_id"], [F.asc("rank")], 1, "_r")
    ordered = top_k_per_key(first.drop("_r"), ["query_id"], [F.asc("rank")], n, "lead_rank")
    text = index.select(F.col("id").alias("chunk_id"), "text")
    return (ordered.join(text, "chunk_id")
            .select("query_id", F.col("lead_rank").cast("int"), "lead_id", "source",
                    excerpt(F.col("text"), excerpt_chars).alias("excerpt")))
