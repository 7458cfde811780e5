r"""Conversations as training text, with a mask over what the assistant says.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. Texts may
contain such control strings, or those of other templates; a backslash after the
first character makes them ordinary text, and one more is added where there are some
already, so every text can be read back as it was.

Whole batches are put together by column: the lengths of all segments give their
places in one buffer, and headers and texts are copied there in one step each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column

START, MIDDLE, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>\n"
# Ways in which control strings of common chat templates go on after their first character.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
FORMATTED = "conv_id {kind}, part int, n_turns long, text string, loss_spans array<struct<start:long,length:long>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the length of each."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return values[offsets[0]:offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All turns in one buffer, and where each turn ends. Takes escaped strings without nulls."""
    (role_bytes, role_sizes), (text_bytes, text_sizes) = _content(roles), _content(texts)
    fixed = len(START) + len(MIDDLE) + len(END)
    ends = np.cumsum(role_sizes + text_sizes + fixed)
    starts = ends - (role_sizes + text_sizes + fixed)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    role_at, text_at = starts + len(START), starts + len(START) + role_sizes + len(MIDDLE)
    for mark, at in ((START, starts), (MIDDLE, role_at + role_sizes), (END, text_at + text_sizes)):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for content, sizes, at in ((role_bytes, role_sizes, role_at), (text_bytes, text_sizes, text_at)):
        moved = np.repeat(at - (np.cumsum(sizes) - sizes), sizes)
        out[np.arange(len(content)) + moved] = content
    return out, ends


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous, part = object(), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        codes = pc.fill_null(ids.dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])  # rows that begin a conversation
        roles, texts = escape(batch.column(1)), escape(batch.column(2))
        out, ends = assemble(roles, texts)
        last = np.append(first[1:], len(codes))
        text = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(np.concatenate([[0], ends[last - 1]]).astype(np.int64)), pa.py_buffer(out))
        role_chars, text_chars = (pc.utf8_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (roles, texts))
        sizes = role_chars + text_chars + len(START) + len(MIDDLE) + len(END)
        before = np.cumsum(sizes) - sizes
        text_at = before + len(START) + role_chars + len(MIDDLE) - np.repeat(before[first], last - first)
        learned = pc.equal(batch.column(1), "assistant").to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays([pa.array(text_at[learned]), pa.array(text_chars[learned])], ["start", "length"])
        n_before = np.concatenate([[0], np.cumsum(learned)])
        parts = np.zeros(len(first), np.int32)
        if ids[0].as_py() == previous:
            parts[0] = part + 1
        previous, part = ids[-1].as_py(), int(parts[-1])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(first)), pa.array(parts), pa.array((last - first).astype(np.int64)), text.cast(pa.string()),
             pa.ListArray.from_arrays(pa.array(n_before[np.append(first, len(codes))].astype(np.int32)), spans)],
            ["conv_id", "part", "n_turns", "text", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """The formatted text of each conversation with the spans to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans`` (start and length in
    characters of the texts of role ``assistant``). Turns are in order of ``turn``, equal
    ones by role and text, null first. Null roles and texts are empty. Turns without a
    ``conv_id`` are one conversation.

    A conversation that is longer than a batch goes on in further rows, numbered by
    ``part`` from 0, so that no task ever holds a whole one. Rows of a partition are in
    order of ``conv_id`` and ``part``.
    """
    rows = turns.select(column(turns, "conv_id").alias("conv_id"), column(turns, "turn").alias("turn"),
                        *[F.coalesce(column(turns, c), F.lit("")).alias(c) for c in ("role", "text")])
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format, FORMATTED.format(kind=kind)))


class _Digest:
    """What is read back of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, text: str, spans: list[dict]) -> None:
        self.chars += len(text)
        for role, said in TURN.findall(text):
            self.n_turns += 1
            self.turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
        for span in spans:
            learned = unescape(text[span["start"]:span["start"] + span["length"]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current: _Digest | None = None
    for batch in batches:
        done = []
        for conv_id, part, text, spans in zip(*(batch.column(i) for i in (0, 1, 3, 4))):
            if not part.as_py():
                done += [current.row()] if current else []
                current = _Digest(conv_id.as_py())
            current.add(text.as_py(), spans.as_py())
        if done:
            yield _rows(done, batch.schema.field(0).type)
        id_type = batch.schema.field(0).type
    if current:
        yield _rows([current.row()], id_type)


def _rows(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(rows[0], kinds))))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Reads the result of :func:`format_conversations` back, one row for each conversation.

    Turns are counted and hashed as ``role``, line break, ``text``, line break; the texts
    under the mask are hashed one after the other. Equal digests before and after
    show that a stored data set is whole. Parts must still be in their order, as
    ``format_conversations`` returns them.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
