"""Quality rules: likeness to trusted text, and plain checks for broken text.

Words and word pairs are hashed into a fixed number of buckets. Two multinomial
distributions over the buckets are estimated, one from documents known to be
good and one from the whole corpus. A document's score is the log-likelihood
ratio of its n-grams under the two, divided by their number, so that long and
short texts compare. Documents under a fixed score are rejected.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column, let, unpacked, whole_row, words

SYMBOLS = r"[#*$%&|<>]"


def _word_hashes(all_words: Column) -> Column:
    return F.transform(all_words, lambda w: F.xxhash64(w))


def _grams(hashes: Column, buckets: int) -> Column:
    """The buckets of all words, then of all pairs of neighbours."""
    words_ = F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))
    pairs = F.transform(_places(F.size(hashes) - 1), lambda i: F.pmod(
        F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)), F.lit(buckets)).cast("int"))
    return F.concat(words_, pairs)


def _places(n: Column) -> Column:
    """The numbers 0 to n - 1; none if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def fit_importance(docs: DataFrame, trusted_ids: DataFrame, buckets: int = 4096,
                   smoothing: float = 1.0, max_trusted: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """The log ratio of trusted to raw frequency for each bucket.

    The raw distribution counts every document. The trusted one counts the
    documents named by the first column of ``trusted_ids``; if there are more than
    ``max_trusted``, the ones with the smallest id hashes, which bounds the table
    that is broadcast. Empty inputs give ratios of zero.
    """
    first = column(trusted_ids, trusted_ids.columns[0])
    chosen = (trusted_ids.select(first.alias("trusted_id")).where(first.isNotNull()).distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted))
    base = (docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("trusted_id"), "left")
            .select("text", F.col("trusted_id").isNotNull().cast("long").alias("trusted")))
    grams = let(_word_hashes(words(F.col("text"))), lambda h: _grams(h, buckets))
    counts = (base.select("trusted", F.explode(grams).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted")))
    raw, trusted = [0] * buckets, [0] * buckets
    for bucket, n, m in counts.collect():  # one row for each bucket at most
        raw[bucket], trusted[bucket] = n, m
    if not sum(trusted):
        return [0.0] * buckets
    return _log_ratios(trusted, raw, smoothing)


def _log_ratios(trusted: list[int], raw: list[int], smoothing: float) -> list[float]:
    """log p(bucket | trusted) - log p(bucket | raw), the trusted counts smoothed towards the raw ones."""
    n_raw, n_trusted, size = sum(raw), sum(trusted), len(raw)
    ratios = []
    for r, t in zip(raw, trusted):
        p_raw = (r + smoothing) / (n_raw + smoothing * size)
        p_trusted = (t + smoothing * size * p_raw) / (n_trusted + smoothing * size)
        ratios.append(log(p_trusted / p_raw))
    return ratios


def _repeated_words(hashes: Column, window: int) -> Column:
    """The number of words in windows of so many words that occur twice or more.

    Distinct windows are counted with a hash set. Only texts that repeat one sort
    their windows to find which words they cover.
    """
    windows = F.transform(_places(F.size(hashes) - (window - 1)), lambda i: F.xxhash64(
        *[F.get(hashes, i + k) for k in range(window)]))

    def in_order(all_windows: Column) -> Column:
        return F.sort_array(F.transform(all_windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        """Each window covers its words up to the start of the next one."""
        own = F.transform(at, lambda p, j: F.least(
            F.lit(window), F.coalesce(F.get(at, j + 1) - p, F.lit(window))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        let(let(in_order(w), starts), covered)))


def judge_quality(docs: DataFrame, importance: list[float], min_score: float = -0.06,
                  min_words: int = 20, max_repeat_percent: int = 30, window: int = 8,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with text statistics, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words or with over
    ``max_repeat_percent`` percent of their words in repeated windows. ``kept`` is
    false for those, and otherwise whether ``score`` reaches ``min_score``. A null or
    empty text has no words and fails. Result columns replace input columns of
    the same names. Every row is judged by itself: ids play no part, and
    repeated rows get equal results.
    """
    text = F.coalesce(column(docs, text_col), F.lit(""))
    ratios = F.split(F.lit(" ".join(map(repr, importance))), " ").cast("array<double>")

    def mean_ratio(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda acc, b: acc + F.get(ratios, b))
        return F.when(F.size(grams) > 0, total / F.size(grams))

    def of_words(w: Column) -> Column:
        return let(_word_hashes(w), lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(h, window).cast("long").alias("n_repeat_words"),
            let(_grams(h, len(importance)), mean_ratio).alias("score")))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    # A one-element array, exploded, keeps the optimizer from computing the struct for each field.
    df = docs.select(
        whole_row(docs), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.explode(F.array(let(words(text), of_words))).alias("found"))
    n_words, repeated = F.col("found.n_words"), F.col("found.n_repeat_words")
    failed = (n_words < min_words) | (F.lit(100) * repeated > max_repeat_percent * n_words)
    kept = ~failed & F.coalesce(F.col("found.score") >= min_score, F.lit(False))
    return df.select(*unpacked(docs.columns, {
        "n_words": n_words, "word_chars": F.col("found.word_chars"), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": repeated, "base_failed": failed,
        "kept": kept, "score": F.col("found.score")}))
