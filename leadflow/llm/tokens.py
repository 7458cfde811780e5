"""Token counts at every prefix of a text, for byte-level BPE vocabularies.

The encoding of a text's prefix ends in one token, and the rest of that prefix is
encoded as if it stood alone. So a table over the prefixes can be filled from left
to right: at each place exactly one token that ends there may follow the last token
of the prefix before it. The table answers how many tokens any prefix has and how
much of a text fits a budget, without encoding anything again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import inf

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.text import column, unpacked, whole_row

# How byte-level BPE splits a text before it merges bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that Unicode versions class or lower-case differently; only the tokenizer itself can tell.
UNSURE = regex.compile("[^\\x00-\\x1b\\x20-\\x84\\x86-\u03a2\u03a4-\u0557\u2000-\u206f\u20a0-\ua7ca"
                       "\uab70-\uffff\U0001f000-\U0001faff]")
SPACE_RUN = regex.compile(r"\s+")
IRREGULAR = regex.compile(r" \s|\s ")
MAX_CACHED = 700_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function by argument; starts afresh when it gets large."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= MAX_CACHED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PrefixCounter:
    """Exact token counts for one vocabulary (the text of its ``tokenizers`` file)."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = False
        spec = json.loads(vocabulary)
        byte_of = {c: b for b, c in byte_characters().items()}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")
        # Special strings that take white space or look at their neighbours.
        self.greedy = [t["content"] for t in spec["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"]]
        self.ids = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items()
                    if t not in self.specials}
        self.longest = max(map(len, self.ids))
        ids = spec["model"]["vocab"]
        self.merges, self.made_of = {}, {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            self.merges[ids[a], ids[b]] = rank
            self.made_of[ids[a + b]] = (ids[a], ids[b], rank)
        self.edges: tuple[dict, dict] = {}, {}
        self.apart = Remembered(lambda pair: self.stay_apart(*pair))
        self.pieces = Remembered(lambda piece: self.of_piece(piece.encode())[-1])
        self.units = Remembered(self._of_unit)
        self.kinds = Remembered(self._kind)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` from its last byte up, and when each was merged away."""
        known = self.edges[side].get(token)
        if known is None:
            known, inner = [(token, inf)], token
            while inner in self.made_of:
                ended = self.made_of[inner][2]
                inner = self.made_of[inner][side]
                known.append((inner, ended))
            known.reverse()
            self.edges[side][token] = known
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two neighbouring tokens."""
        lefts, rights, merges = iter(self._edge(left, 1)), iter(self._edge(right, 0)), self.merges
        (a, a_end), (b, b_end) = next(lefts), next(rights)
        while True:
            crossing = merges.get((a, b))
            if crossing is not None and crossing < a_end and crossing <= b_end:
                return False  # of equal merges the left one is first
            if a_end == b_end == inf:
                return True
            if a_end <= b_end:
                a, a_end = next(lefts)
            else:
                b, b_end = next(rights)

    def of_piece(self, piece: bytes) -> list[int]:
        """Token counts after 0, 1, 2, ... bytes of one piece."""
        last, counts, ids, apart = [-1], [0], self.ids, self.apart
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids.get(piece[start:end])
                if token is not None and (not start or apart[last[start], token]):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _of_unit(self, unit: str) -> int:
        if unit[1:].isalpha() and unit[0] == " ":  # a word, hardly ever seen again in another unit
            return self.of_piece(unit.encode())[-1]
        return sum(map(self.pieces.__getitem__, PIECES.findall(unit)))

    def _units(self, text: str) -> list[str] | None:
        """Parts whose counts add up to that of the text; None if it has special strings or rare characters."""
        if UNSURE.search(text) or any(s in text for s in self.specials):
            return None
        if IRREGULAR.search(text):
            return PIECES.findall(text)
        first, *rest = text.split(" ")  # single spaces belong to the word that follows
        return [first, *(" " + unit for unit in rest)]

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        units = self._units(text)
        if units is not None:
            return sum(map(self.units.__getitem__, units))
        if any(s in text for s in self.greedy):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        total = start = 0
        for special in self.special.finditer(text):
            total += self._count_plain(text[start:special.start()]) + 1
            start = special.end()
        return total + self._count_plain(text[start:])

    def _count_plain(self, text: str) -> int:
        """The number of tokens of a text without special strings."""
        shown = UNSURE.sub(lambda m: self.kinds[m[0]], text)
        return sum(self.pieces[text[found.start():found.end()]] for found in PIECES.finditer(shown))

    def _kind(self, character: str) -> str:
        """A letter, digit, symbol or white space that the tokenizer classes like ``character``."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return next((c for c in "a0!" if len(split(c + character)) == 1), "\t")

    def prefixes(self, text: str) -> list[int]:
        """The number of tokens of each prefix of 0, 1, 2, ... characters, encoded by itself."""
        if any(s in text for s in self.greedy):
            return [len(self.tokenizer.encode(text[:k], add_special_tokens=False)) for k in range(len(text) + 1)]
        counts, start = [0], 0
        for special in self.special.finditer(text):
            # Until its last character is there, a special string is text like any other.
            table, before = self.prefixes(text[start:special.end() - 1]), counts[-1]
            counts += [before + n for n in table[1:]]
            counts.append(before + table[special.start() - start] + 1)
            start = special.end()
        before = counts[-1]
        return counts + [before + n for n in self._plain_prefixes(text[start:])[1:]]

    def _plain_prefixes(self, text: str) -> list[int]:
        """The same for a text without special strings."""
        shown = UNSURE.sub(lambda m: self.kinds[m[0]], text)
        counts, before, run_start, run_end, run = [0], 0, 0, 0, [0]
        for found in PIECES.finditer(shown):
            start, piece = found.start(), found[0]
            table, n_bytes = self.of_piece(text[start:found.end()].encode()), 0
            for k, character in enumerate(piece, 1):
                at = start + k - 1
                n_bytes += len(text[at].encode())
                if character.isspace():  # at the end of a text, white space is one piece
                    if at >= run_end:
                        run_start, run_end, run_bytes = at, SPACE_RUN.match(shown, at).end(), 0
                        run = self.of_piece(text[run_start:run_end].encode())
                    run_bytes += len(text[at].encode())
                    counts.append(counts[run_start] + run[run_bytes])
                elif k == 2 and piece in ("'re", "'ve", "'ll"):  # not yet a contraction
                    counts.append(before + 2)
                else:
                    counts.append(before + table[n_bytes])
            before += table[-1]
        return counts

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens of the text, and of characters in its longest prefix of at most ``budget`` tokens."""
        units = self._units(text)
        counts = None if units is None else [*map(self.units.__getitem__, units)]
        total = self.count(text) if counts is None else sum(counts)
        if total <= budget:
            return total, len(text)
        if counts is None or IRREGULAR.search(text):
            return total, max(k for k, n in enumerate(self.prefixes(text)) if n <= budget)
        at = used = 0
        for unit, with_it in zip(units, accumulate(counts)):
            if with_it > budget:
                break
            at, used = at + len(unit), with_it
        return total, at + max(k for k, n in enumerate(self.prefixes(unit)) if used + n <= budget)


@lru_cache(maxsize=2)
def prefix_counter(vocabulary: str) -> PrefixCounter:
    """The counter of a worker process, kept from task to task with the words it has seen."""
    return PrefixCounter(vocabulary)


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fit_chars``.

    ``fit_chars`` is the length of the longest prefix that has at most ``budget``
    tokens. Counts equal those of the ``tokenizers`` library without added special
    tokens; a null text counts as an empty one. Result columns replace input columns
    of their names. The file is read where the job is started and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary)
        for batch in batches:
            counts, fits = [], []
            for value in batch.column(1):
                count, fit = counter.measure(value.as_py() or "", budget)
                counts.append(count)
                fits.append(fit)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(fits, pa.int64())],
                ["row", "n_bytes", "n_tokens", "fit_chars"])

    text = column(docs, text_col)
    df = docs.select(whole_row(docs), text.alias("text"),
                     F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    out = df.select("row", "n_bytes", F.lit(0).cast("long").alias("n_tokens"),
                    F.lit(0).cast("long").alias("fit_chars")).schema
    return df.mapInArrow(run, out).select(*unpacked(docs.columns, {
        "n_bytes": F.col("n_bytes"), "n_tokens": F.col("n_tokens"),
        "over_limit": F.col("n_tokens") > budget, "fit_chars": F.col("fit_chars")}))
