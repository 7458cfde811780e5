"""The language of a text, by naive Bayes over hashed runs of characters.

Every run of one to three characters falls into one of a fixed number of buckets. A
multinomial distribution over the buckets is fitted for each language. The table of log
probabilities is sent to the tasks once; a text looks up the rows of its own runs only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column, unpacked, whole_row

RUN = 3  # the longest run of characters
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``weights`` has a row of log probabilities for each language, ``prior`` their shares, as logs."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, str, int]]:
    """Stretches of the lower-cased texts: which text, the characters, and how many runs begin there."""
    for i, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, len(text), CHARS_AT_ONCE):
            here = min(CHARS_AT_ONCE, len(text) - start)
            yield i, text[start:start + here + RUN - 1].ljust(here + RUN - 1), here


def _groups(texts: list[str | None]) -> Iterator[list[tuple[int, str, int]]]:
    """The pieces in groups that are small enough to be hashed together."""
    group, size = [], 0
    for piece in _pieces(texts):
        if group and size + piece[2] > CHARS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(piece)
        size += piece[2]
    if group:
        yield group


def _hashed(group: list[tuple[int, str, int]], buckets: int) -> Iterator[np.ndarray]:
    """The bucket of the run at each character, for runs of one, two and three characters."""
    joined = "".join(piece for _, piece, _ in group).encode("utf-32-le", "surrogatepass")
    chars = np.frombuffer(joined, np.uint32).astype(np.uint64)
    h = np.zeros(len(chars) - RUN + 1, np.uint64)
    for k in range(RUN):
        h = (h + chars[k:k + len(h)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        yield ((h >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _places(group: list[tuple[int, str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of each piece begin and end among those of the group."""
    starts = np.cumsum([0] + [len(piece) for _, piece, _ in group[:-1]])
    return starts, starts + np.array([n for _, _, n in group])


def _bucket_counter(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for group in _groups(batch.column(1).to_pylist()):
                starts, ends = _places(group)
                for found in _hashed(group, buckets):
                    for (i, _, _), start, end in zip(group, starts, ends):
                        total = totals.setdefault(languages[i], np.zeros(buckets, np.int64))
                        total += np.bincount(found[start:end], minlength=buckets)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
                ["lang", "bucket", "n"])
    return count


def fit_languages(docs: DataFrame, buckets: int = 16_384, max_docs: int = 2_000, max_languages: int = 200,
                  smoothing: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Fits the distributions to labelled texts.

    Learns from about ``max_docs`` documents of each language, chosen by the hash of their id,
    and knows the ``max_languages`` most frequent languages. Rows without an id, a text or a
    language are not used.
    """
    rows = docs.select(column(docs, id_col).alias("id"), column(docs, lang_col).cast("string").alias("lang"),
                       column(docs, text_col).alias("text")).where("id is not null and lang is not null")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, buckets)), np.zeros(0))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, max_docs / n)])
    chosen = rows.where(draw < F.try_element_at(share, F.col("lang"))).where("text is not null")
    counts = (chosen.select("lang", "text").mapInArrow(_bucket_counter(buckets), "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # languages x buckets rows at most
    languages = [lang for lang, _ in sizes]
    table = np.full((len(languages), buckets), smoothing)
    place = {lang: i for i, lang in enumerate(languages)}
    found = np.array([place[lang] for lang in counts.column("lang").to_pylist()], np.int64)
    table[found, counts.column("bucket").to_numpy()] += counts.column("n").to_numpy()
    prior = np.array([n for _, n in sizes], float)
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)), np.log(prior / prior.sum()))


def score_texts(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """The log likelihood of each text under each language, with the prior."""
    scores = np.tile(model.prior, (len(texts), 1))
    for group in _groups(texts):
        owners = [i for i, _, _ in group]
        cuts = np.stack(_places(group), 1).ravel()[:-1]  # runs that reach into the next piece lie between two cuts
        last = _places(group)[1][-1]
        for found in _hashed(group, model.weights.shape[1]):
            for j, weights in enumerate(model.weights):
                np.add.at(scores[:, j], owners, np.add.reduceat(weights[found[:last]], cuts)[::2])
    return scores


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Only the text counts, all of it. Texts that are null or have no letter are ``und`` with score 0,
    and so are all texts if the model knows no language. Result columns replace input
    columns of the same names; repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        scores = score_texts(texts.to_pylist(), known)
        best = scores.argmax(1)
        chance = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array(known.languages, pa.string()).take(pa.array(best)), pa.array(chance)], ["lang", "score"])

    text = column(docs, text_col)
    if not model.languages:
        found = F.lit(None).cast("struct<lang:string,score:double>")
    else:
        found = predict(F.when(text.rlike(r"\p{L}"), text))
    rows = docs.select(whole_row(docs), found.alias("found"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    known = F.col("readable") & F.col("found").isNotNull()
    return rows.select(*unpacked(docs.columns, {
        "lang_pred": F.when(known, F.col("found.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("found.score")).otherwise(0.0)}))
