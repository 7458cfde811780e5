"""Packing of tokenized documents into training sequences of fixed length.

Documents are dealt into groups, and each group is packed by best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences that a group needs. A
group that meets its bound with full sequences is certified and done. The others
give up the documents of their loose sequences, which are mixed and packed again.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from struct import pack as pack_numbers
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.text import column
from leadflow.llm.tokens import UNSURE, Remembered, byte_characters
from leadflow.session import stored

# How the word-level vocabulary splits normalised text; white space goes.
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Token ids as little-endian 32-bit numbers, remembered for each word.

    White space always ends a word and is dropped, so the ids of a text are those
    of its words in turn.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.words = Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if not word.isalpha():
            pieces = WORD_PIECES.findall(word)
            if pieces != [word]:
                return b"".join(map(self.words.__getitem__, pieces))
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        ids = [token.id for token in self.model.tokenize(shown)]
        return pack_numbers(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if "<|" in text or UNSURE.search(text):  # special tokens or rare characters
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = (text if text.isascii() else normalize("NFC", text)).lower().split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its token ids and ``end_id``; a null text is empty. Only documents
    of over ``capacity`` ids are cut, into pieces of that length and a rest.
    ``ids_crc32`` is the checksum of the ids as unsigned little-endian 32-bit numbers.
    ``with_ids`` adds the ids themselves as binary column ``ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            rows, pieces = [], []
            for number, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append(number)
                    pieces.append((piece, start, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), [
                pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])] if pieces else []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *columns[:5 if with_ids else 4]],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5])

    source = docs.select(column(docs, id_col).alias("doc_id"), column(docs, text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                             + ", ids binary" * with_ids)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The fewest sequences that can hold pieces of these lengths, as far as is known.

    Rounds lengths with dual-feasible functions: however pieces share a sequence, the
    sum of their rounded lengths is at most the capacity. One family counts long pieces
    as full and leaves out short ones; the other rounds to multiples of ``1 / k``.
    """
    n = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(n * np.arange(capacity + 1))])
    count = np.concatenate([[0], np.cumsum(n)])
    cut = np.arange(0, capacity // 2 + 1)
    long, middle = count[-1] - count[capacity - cut + 1], total[capacity - cut + 1] - total[cut]
    best = int(np.max(long + -(-middle // capacity)))
    length = np.arange(capacity + 1)
    for k in range(1, 30):
        scaled = (k + 1) * length
        rounded = np.where(scaled % capacity, scaled // capacity * capacity, k * length)
        best = max(best, -(-int(np.sum(n * rounded)) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the free places of each sequence.

    ``lengths`` descend. Each piece goes to the fullest sequence that has room for it.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free places
    rooms = 0  # bit r is set if a sequence has r free places
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        free[chosen] = left = room - length
        if left:
            having[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def left_open(lengths: np.ndarray, free: np.ndarray, capacity: int) -> np.ndarray:
    """Which sequences of a group should exchange their pieces with other groups.

    If the group needs no more sequences than its lower bound, only the emptiest one may gain from that;
    otherwise all that are not full.
    """
    if len(free) > lower_bound(lengths, capacity):
        return free > 0
    return (np.arange(len(free)) == free.argmax()) & (free > 0)


def pack(pieces: DataFrame, capacity: int = 4096, rows_per_group: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``). A sequence
    has no gaps before its last piece. Groups have about ``rows_per_group`` rows whatever
    the data, equal rows included, so a task's memory is bounded.

    A group that meets its lower bound is done but for its emptiest sequence. What is not full in the others
    is mixed and packed again, until a round saves no sequence or all that is left fits one group.
    Result columns replace input columns of the same names.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "open")]
    done: list[DataFrame] = []
    rest, before = stored(pieces.select(*columns)), None
    for number in itertools.count():
        groups = 1 + rest.count() // rows_per_group
        packed = stored(_pack_groups(rest, columns, number, groups, capacity))
        used, open_ = packed.where("offset = 0").agg(F.count("*"), F.count_if("open")).first()
        if groups == 1 or not open_ or before is not None and used >= before:
            return reduce(DataFrame.unionAll, [*done, packed.drop("open")])
        done.append(packed.where("not open").drop("open"))
        rest, before = packed.where("open").select(*columns), open_


def _pack_groups(rows: DataFrame, columns: list[str], number: int, groups: int, capacity: int) -> DataFrame:
    key = "_".join(["group", *columns])  # longer than any column's name, so it is none of them

    def run(table: pa.Table) -> pa.Table:
        group = table.column(key)[0].as_py()
        table = table.drop_columns([key]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        names = number << 56 | group << 28
        return (table.append_column("sequence_id", pa.array(names | sequence)).append_column("offset", pa.array(offset))
                .append_column("open", pa.array(left_open(lengths, free, capacity)[sequence])))

    # Rows are dealt by their place in the stored table, which stays the same when a task is repeated.
    keyed = rows.withColumn(key, F.pmod(F.xxhash64(F.lit(number), F.monotonically_increasing_id()), F.lit(groups)))
    schema = rows.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                         F.lit(False).alias("open")).schema
    return keyed.groupBy(key).applyInArrow(run, schema)
