"""Phrases whose words occur together far more often than their parts suggest.

Words are counted in stripes: for each prefix of words, a counter of the words that follow
it. The counter of the empty prefix counts single words. Tasks build stripes for as much
text as they may hold and shuffle those; the counters of a prefix are then added up word
by word. From the merged stripes come the extensions of each prefix, how often the prefix
itself occurs, and the most frequent longer phrase around each shorter one.

Most phrases of three words occur once, but a frequent phrase is made of frequent pairs. So
pairs are counted first, and a second pass looks only where all pairs may be frequent. It
knows them by a table of hashes of fixed size: a clash costs time, not accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.text import column
from leadflow.session import stored

BREAKS = r"[.,;:!?\n-\r]"
STRIPES = "lang string, n_words int, prefix string, segment int, stripe array<struct<word:string,f:long>>"
# A stripe is cut into this many segments by the hash of its words, so that several tasks
# share the counters of a frequent prefix. Only the empty prefix is followed by every word.
SEGMENTS, WORD_SEGMENTS = 8, 1024
PAIR_SLOTS = 67_108_859  # a prime; the table of frequent pairs has a bit for each, 8 MB in all


def _joined(left: pa.Array, right: pa.Array | str, separator: str) -> pa.Array:
    right = pa.scalar(right, pa.large_string()) if isinstance(right, str) else right
    return pc.binary_join_element_wise(left, right, pa.scalar(separator, pa.large_string()))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts as codes, -1 between pieces; the word and the hash of each code.

    Codes follow the order of the hashes.
    """
    ended = _joined(pc.ascii_lower(texts.cast(pa.large_string())), ".", "")
    spaced = pc.replace_substring(pc.replace_substring_regex(ended, BREAKS, " \n "), "\t", " ")
    found = pc.split_pattern(spaced, " ").flatten().dictionary_encode()
    names = found.dictionary.to_pylist()
    hashes = np.array([crc32(name.encode()) for name in names], np.int64)
    order = np.argsort(hashes, kind="stable")
    code = np.empty(len(names), np.int64)
    code[order] = np.arange(len(names))
    codes = code[found.indices.to_numpy()]
    if "" in names:
        codes = codes[codes != code[names.index("")]]
    codes[codes == code[names.index("\n")]] = -1
    return codes, found.dictionary.take(pa.array(order)), hashes[order]


def _pair_slot(lang, first, second):
    """The place of a pair of words in the table of frequent pairs, from the CRC-32 of each; below 2**63 throughout."""
    return (first * 1_000_003 + second * 998_244_353 + lang) % PAIR_SLOTS


def _stripes(lang: str, texts: pa.Array, sizes: range, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The stripes of all phrases of so many words, or of those made of ``frequent`` pairs only."""
    codes, names, hashes = _words(texts)
    at = np.flatnonzero(codes >= 0)  # where the phrases begin
    prefix_of, prefixes = np.zeros(len(at), np.int64), pa.array([""], pa.large_string())
    for n in range(1, sizes.stop):
        if not len(at):
            return
        keys, prefix_of, counts = np.unique(
            prefix_of * len(names) + codes[at + n - 1], return_inverse=True, return_counts=True)
        prefix, word = keys // len(names), keys % len(names)
        words = names.take(pa.array(word))
        if n in sizes:
            segment = hashes[word] * (SEGMENTS if n > 1 else WORD_SEGMENTS) >> 32
            first = np.flatnonzero(np.diff(prefix, prepend=-1) | np.diff(segment, prepend=-1))
            stripes = pa.ListArray.from_arrays(
                pa.array(np.append(first, len(keys)).astype(np.int32)),
                pa.StructArray.from_arrays([words.cast(pa.string()), pa.array(counts.astype(np.int64))], ["word", "f"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(first), pa.string()), pa.array(np.full(len(first), n, np.int32)),
                 prefixes.take(pa.array(prefix[first])).cast(pa.string()), pa.array(segment[first].astype(np.int32)), stripes],
                ["lang", "n_words", "prefix", "segment", "stripe"])
        prefixes = words if n == 1 else _joined(prefixes.take(pa.array(prefix)), words, " ")
        more = codes[at + n] >= 0  # every text ends with a break
        at, prefix_of = at[more], prefix_of[more]
        if frequent is not None:
            slot = _pair_slot(crc32(lang.encode()), hashes[codes[at + n - 1]], hashes[codes[at + n]])
            more = frequent[slot >> 5] >> (slot & 31) & 1 == 1
            at, prefix_of = at[more], prefix_of[more]


def _stripe_counter(sizes: range, bytes_at_once: int, frequent=None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = frequent.value if frequent else None
        held: dict[str, list[pa.Array]] = {}
        waiting: dict[str, int] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                held.setdefault(lang, []).append(texts)
                waiting[lang] = waiting.get(lang, 0) + (pc.sum(pc.binary_length(texts)).as_py() or 0)
            while sum(waiting.values()) > bytes_at_once:
                largest = max(waiting, key=waiting.get)
                waiting.pop(largest)
                yield from _stripes(largest, pa.concat_arrays(held.pop(largest)), sizes, pairs)
        for lang, texts in held.items():
            yield from _stripes(lang, pa.concat_arrays(texts), sizes, pairs)
    return count


def _merge(stripes: DataFrame) -> DataFrame:
    """Adds up the counters of each prefix. Whole stripes are shuffled; the sums then stay in place."""
    return (stripes.repartition("lang", "prefix", "segment")
            .select("lang", "n_words", "prefix", "segment", F.inline("stripe"))
            .groupBy("lang", "prefix", "segment", "word", "n_words").agg(F.sum("f").alias("f")).drop("segment"))


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A bit for each slot that one of the pairs falls into."""
    lang, first, second = (F.crc32(F.col(c).cast("binary")) for c in ("lang", "prefix", "word"))
    slots = pairs.select(_pair_slot(lang, first, second).alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 5).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow()  # 2 million rows at most
    table = np.zeros(PAIR_SLOTS // 32 + 1, np.int64)
    table[bits.column("place").to_numpy()] = bits.column("bits").to_numpy()
    return table.astype(np.uint32)


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, text_col: str = "text",
                  lang_col: str = "lang", bytes_at_once: int = 16_000_000) -> DataFrame:
    """How often each word and each phrase of up to ``max_words`` words occurs in each language.

    Returns ``lang``, ``n_words``, ``prefix``, ``word`` and ``f``: all words (``n_words`` 1, empty
    prefix), but only phrases found ``min_count`` times or more. A task holds about
    ``bytes_at_once`` of text, or one text if that is longer.
    """
    rows = docs.select(F.coalesce(column(docs, lang_col).cast("string"), F.lit("und")).alias("lang"),
                       column(docs, text_col).alias("text")).where("text is not null")
    short = stored(_merge(rows.mapInArrow(_stripe_counter(range(1, 3), bytes_at_once), STRIPES))
                   .where((F.col("n_words") == 1) | (F.col("f") >= min_count)))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(short.where("n_words = 2")))
    longer = rows.mapInArrow(_stripe_counter(range(3, max_words + 1), bytes_at_once, frequent), STRIPES)
    return short.unionByName(_merge(longer).where(F.col("f") >= min_count))


def _decimal(count: str) -> Column:
    return F.col(count).cast("decimal(15,0)")


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, subsumed_percent: int = 50,
                      top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                      bytes_at_once: int = 16_000_000) -> DataFrame:
    """The ``top`` phrases of each language, best first.

    Texts are cut at punctuation and line breaks, then into words at spaces and tabs; A-Z
    are lower-cased. A phrase that occurs ``a`` times, and its two parts ``l`` and ``r`` times, scores
    a * a / (l * r) in millionths, rounded down. Of all ways to cut it, the one with the lowest
    score counts, then the one with the shortest first part. A phrase is left out if a longer
    one around it occurs at least ``subsumed_percent`` percent as often. Equal scores are in
    order of ``a``, largest first, then of the phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. Null texts have no words, a null language is ``und``, repeated rows count each
    time, and a language without such phrases has no rows. Other columns are ignored.
    Counts are exact up to 10**15.
    """
    counts = stored(count_phrases(docs, max_words, min_count, text_col, lang_col, bytes_at_once))
    total = counts.where("n_words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where(F.col("f") >= min_count).select(
        "lang", F.when(F.col("n_words") == 1, F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word")).alias("phrase"),
        "n_words", "f")
    phrases = known.where("n_words > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    k, n_words = F.col("k"), F.col("n_words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1))).select(
        "lang", "phrase", "n_words", "k", F.col("f").alias("a"),
        part(F.lit(1), k).alias("left"), part(k + 1, n_words - k).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    square, product = _decimal("a") * _decimal("a"), _decimal("l") * _decimal("r")
    scored = cuts.select("lang", "phrase", "n_words", "k", "a", "l", "r", square.alias("square"), product.alias("product"))
    scored = scored.withColumn("score", F.expr("square * 1000000 div product"))
    best = scored.groupBy("lang", "phrase", "n_words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # All shorter phrases inside each phrase, and how often the most frequent phrase around them occurs.
    inside = phrases.where("n_words > 2").select("lang", "f", F.explode(F.expr(
        "flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), "
        "i -> array_join(slice(words, i, m), ' '))))")).alias("phrase"))
    around = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = best.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(F.lit(100) * F.col("longer") < F.lit(subsumed_percent) * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
