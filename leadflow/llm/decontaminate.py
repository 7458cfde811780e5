"""Benchmark passages in training documents, found with the Wu-Manber algorithm.

Every run of ten words of a benchmark item is a pattern. The search looks at the
last few bytes of the shortest pattern's length in the text. A shift table tells
how far no pattern can end there, so most of a text is skipped. Where the shift
is zero, the block selects the patterns that have it in that place, and a direct
comparison confirms each occurrence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column, unpacked, whole_row
from leadflow.session import stored

# ASCII letters and digits in lower case, all bytes of other characters as they are, else a space.
NORMAL = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MAX_BLOCK = 8
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Patterns:
    """Shift table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: dict[bytes, list[int]]):
        self.reach = min(map(len, patterns))
        self.block = min(MAX_BLOCK, max(1, self.reach // 2))
        self.furthest = self.reach - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[tuple[bytes, list[int]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, self.reach + 1):
                part = pattern[end - self.block:end]
                self.shifts[part] = min(self.shifts.get(part, self.furthest), self.reach - end)
            self.buckets[pattern[self.reach - self.block:self.reach]].append((pattern, items))

    def find(self, text: bytes) -> Iterator[tuple[int, int, list[int]]]:
        """Start, end and items of each occurrence."""
        shift_of, furthest, block, end = self.shifts.get, self.furthest, self.block, self.reach
        last = len(text)
        while end <= last:
            part = text[end - block:end]
            shift = shift_of(part, furthest)
            if shift:
                end += shift
                continue
            start = end - self.reach
            for pattern, items in self.buckets[part]:
                if text.startswith(pattern, start):
                    yield start, start + len(pattern), items
            end += 1


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def build_patterns(items: list[bytes | None], window: int) -> list[Patterns]:
    """Matchers for all windows of the items, by length so that short ones don't slow the others.

    An item with fewer words than a window is one pattern; one without words has none.
    """
    by_length: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for number, text in enumerate(items):
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" " + b" ".join(words[i:i + window]) + b" "
            owners = by_length[min(5, len(pattern).bit_length())][pattern]
            if not owners or owners[-1] != number:
                owners.append(number)
    return [Patterns(p) for p in by_length.values()]


def scan(text: bytes | None, matchers: list[Patterns]) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Number of words, merged spans of hit words (from, to), and the items that occur."""
    words = normal_words(text)
    line = b" " + b" ".join(words) + b" "
    found = [hit for m in matchers for hit in m.find(line)] if words else []
    if not found:
        return len(words), [], set()
    starts, at = [], 1
    for word in words:
        starts.append(at)
        at += len(word) + 1
    spans: list[tuple[int, int]] = []
    for start, end in sorted({(s, e) for s, e, _ in found}):
        first, after = bisect_right(starts, start), bisect_right(starts, end - 1)
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(after, spans[-1][1]))
        else:
            spans.append((first, after))
    return len(words), spans, set().union(*(items for _, _, items in found))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        max_block_bytes: int = 4_000_000, text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``.

    Words are runs of ASCII letters and digits and of all other characters outside
    ASCII, in lower case (A-Z). A word is hit if it is part of an occurrence of
    ``window`` consecutive words of an item; a shorter item occurs as a whole. ``hit_spans``
    lists the runs of hit words (from, to), ``item_ids`` the items found, as sorted
    strings. Null texts have no words, and items without words find nothing. What an
    item without an id finds is hit too, but adds nothing to ``item_ids``.
    Result columns replace input columns of their names.

    The benchmark is searched in blocks of about ``max_block_bytes`` of text, so that
    neither the driver nor a task ever holds more of it. If there are several, the documents are
    numbered and stored once; each block is a pass of its own that stores its hits only.
    """
    items = benchmark.select(column(benchmark, item_id_col).cast("string").alias("item"),
                             column(benchmark, item_text_col).cast("binary").alias("text")).dropna(subset=["text"]).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // max_block_bytes
    df = docs.select(whole_row(docs), column(docs, text_col).cast("binary").alias("text"))

    def search(df: DataFrame, block: int) -> DataFrame:
        """The first column of ``df`` with the hits in its second, ``text``."""
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()  # bounded above
        names, texts, key = [r.item for r in rows], [bytes(r.text) for r in rows], df.columns[0]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matchers = build_patterns(texts, window)
            for batch in batches:
                results = [scan(text.as_py(), matchers) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([n for n, _, _ in results], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in hit] for _, hit, _ in results], SPANS),
                    pa.array([[names[i] for i in found if names[i] is not None] for _, _, found in results],
                             pa.list_(pa.string()))], [key, "n_words", "spans", "items"])

        return df.mapInArrow(run, df.select(
            key, F.lit(0).cast("long").alias("n_words"),
            F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
            F.array().cast("array<string>").alias("items")).schema)

    if n_blocks == 1:
        df = search(df, 0)
    else:
        numbered = stored(df.withColumn("number", F.monotonically_increasing_id()))
        texts = numbered.select("number", "text")
        found = stored(search(texts, 0))  # has a row for each document; the other passes add to it
        for block in range(1, n_blocks):
            found = found.union(stored(search(texts, block).where(F.size("spans") > 0)))
        found = found.groupBy("number").agg(F.max("n_words").alias("n_words"), *[
            F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")])
        df = numbered.join(found, "number")
    merged = F.aggregate(F.array_sort("spans"), F.array().cast("array<struct<start:int,end:int>>"), _merge)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    df = df.select("row", "n_words", F.explode(F.array(merged)).alias("hit_spans"),
                   F.array_sort(F.array_distinct("items")).alias("item_ids"))
    return df.select(*unpacked(docs.columns, {
        "n_words": F.col("n_words"), "n_hit": hit, "hit_spans": F.col("hit_spans"),
        "item_ids": F.col("item_ids")}))


def _merge(spans, span):
    """``spans`` with ``span``, which starts last, added to the last one if they touch."""
    last = F.get(spans, F.size(spans) - 1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    return F.when(span["start"] <= last["end"], F.concat(
        F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(F.concat(spans, F.array(span)))
