"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents whose fingerprints differ in at most three
bits are linked. To find those pairs without comparing all, a fingerprint is cut
into segments of 23, 23 and 18 bits. The binary Golay code splits all 23-bit words
into balls around 4,096 codewords, so the index of the nearest codeword survives
most single-bit errors. For the rest a segment also gets the indices of nearby
codewords: two segments that differ in one bit always share an index.

Three errors in three segments leave either one segment intact and another with
at most one error, or one error in each. So these keys meet for every linked pair:
one segment as it is with an index of another (six combinations), or an index of
both long segments with one half of the short one (two combinations). Candidates
are joined by key and verified by their distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column
from leadflow.operators.components import connected_components
from leadflow.session import stored

MAX_DISTANCE = 3
SEGMENTS = (23, 23, 18)
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code of length 23.
GENERATOR = 0b110001110101
# The eight bits of each byte value, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
PLACES = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, grams, repeat(42))), np.uint8).reshape(-1, 8)
    by_value = np.bincount((digests + PLACES).ravel(), minlength=2048).reshape(8, 256)
    ones = by_value @ BYTE_BITS
    return int(np.packbits(2 * ones > len(digests)).view(">i8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator: 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """The error of up to three bits that leaves each remainder."""
    single = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(single[:, None, None] | single[None, :, None] | single[None, None, :])
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def nearby_codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """For each 23-bit word a row of codeword indices, with repeats.

    The first is the nearest codeword. The others are those that one flipped bit
    would lead to, if their index is smaller: of two words that differ in one bit,
    both have the smaller of their nearest indices.
    """
    flipped = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])[None, :]
    index = (flipped ^ errors[_remainder(flipped)]) >> 11
    return np.minimum(index, index[:, :1])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    errors = _error_patterns()
    for batch in batches:
        prints = batch.column(0).to_numpy().astype(np.uint64)
        for at in range(0, len(prints), 2_000):
            part = prints[at:at + 2_000]
            exact = [(part >> np.uint64(41)).astype(np.int64),
                     (part >> np.uint64(18) & np.uint64(2**23 - 1)).astype(np.int64),
                     (part & np.uint64(2**18 - 1)).astype(np.int64)]
            near = [nearby_codewords(segment, errors) for segment in exact]
            row = np.arange(len(part))[:, None]
            found = []
            pairs = [(i, j) for i, j in product(range(3), repeat=2) if i != j]
            for family, (i, j) in enumerate(pairs):
                found.append((row, family << 60 | exact[i][:, None] << 12 | near[j]))
            both = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(part), -1)
            both = _distinct(np.broadcast_to(row, both.shape), both)
            for family, half in ((6, exact[2] >> 9), (7, exact[2] & 511)):
                found.append((both[0], (family & 7) << 60 | half[both[0]] << 24 | both[1]))
            rows, keys = (np.concatenate(x) for x in zip(*[
                _distinct(np.broadcast_to(r, k.shape), k) for r, k in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(part[rows].astype(np.int64))], ["key", "fp"])


def _distinct(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of row and key once."""
    rows, keys = rows.ravel(), keys.ravel()
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return rows[new], keys[new]


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id``, ``text_hash``, ``fingerprint``, ``component_id``, ``root``.

    Texts are lower-cased (A-Z), cut into words at ASCII white space and into
    shingles of so many words, repeats included. A shorter text is one shingle. Texts
    without words, null ones too, have fingerprint 0 and are linked like others.
    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_distance`` (up to 3) differing bits. Rows without an id take the component
    of their fingerprint; it is null if no row with an id is in it. Rows that repeat
    an id are compared one by one, so unrelated components may have the same
    ``component_id``; ``root``, the smallest fingerprint of a component as a signed
    number, tells them apart.

    Equal fingerprints are joined to one node before any pair is formed, so
    thousands of copies cost as much as one.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["id", "text_hash", "fp"])

    text = column(docs, text_col)
    source = docs.select(column(docs, id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                         text.cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    prints = stored(source.mapInArrow(fingerprints, f"id {kind}, text_hash bigint, fp bigint"))
    smallest = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    keys = stored(smallest.select("fp").mapInArrow(_keys, "key bigint, fp bigint"))
    other = keys.select(F.col("key").alias("other_key"), F.col("fp").alias("other_fp"))
    links = keys.join(other, (F.col("key") == F.col("other_key")) & (F.col("fp") < F.col("other_fp"))
                      & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other_fp"))) <= max_distance))
    roots = connected_components(links.select(F.col("fp").alias("a"), F.col("other_fp").alias("b")))
    members = smallest.join(roots, smallest["fp"] == roots["node"], "left").select(
        F.coalesce("root", "fp").alias("root"), "fp", "first_id")
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(members.join(firsts, "root").select(F.col("fp").alias("group_fp"), "component_id", "root"))
    return prints.join(groups, F.col("fp") == F.col("group_fp")).select(
        "id", "text_hash", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "root")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    Takes the parameters of :func:`near_duplicate_groups`. Of rows that repeat an id
    and text one stays. A group without any id keeps one of its rows too.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance, id_col, text_col)
    best = F.min(F.struct(F.col("id").isNull().alias("anonymous"), "id", "text_hash")).alias("best")
    chosen = groups.groupBy("root").agg(best).select(
        F.col("best.id").alias("best_id"), F.col("best.text_hash").alias("best_hash"))
    rows = docs.select(F.struct("*").alias("row"), column(docs, id_col).alias("id"),
                       F.xxhash64(column(docs, text_col)).alias("text_hash"))
    return (rows.join(chosen, F.col("id").eqNullSafe(F.col("best_id"))
                      & (F.col("text_hash") == F.col("best_hash")), "left_semi")
            .dropDuplicates(["id", "text_hash"]).select("row.*"))
