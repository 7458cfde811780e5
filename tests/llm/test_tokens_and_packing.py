"""Token counts and packing against the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.packing import best_fit_decreasing, left_open, lower_bound, pack, tokenize_pieces
from leadflow.llm.tokens import PrefixCounter, count_tokens

# Made-up texts with special strings, odd white space and characters of several scripts.
TEXTS = [None, "", " ", "a  b \n\n c", "x<|endoftext|>y", "it're we'll 'r", "Σίσυφος ՘", "the boat " * 3000,
         "Éa\x1cb c", "aaaaaaaaaaaaa  aaaaaaaa", "中文 字 \U0001f600!"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, row string")
    for r in count_tokens(docs, path("byte_bpe_50k.json"), 5).collect():
        text = TEXTS[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(text.encode()), n > 5)
        assert len(tokenizer.encode(text[:r.fit_chars], add_special_tokens=False).ids) <= 5
    assert count_tokens(docs.limit(0), path("byte_bpe_50k.json"), 5).count() == 0


def test_every_prefix_is_counted_as_if_it_stood_alone():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    count = lambda t: len(counter.tokenizer.encode(t, add_special_tokens=False).ids)
    chosen, parts = random.Random(7), [*"ab eé't \n  rlv1!-thein中", "'re", "'ll", " the", "ing"]
    rare = [*"Σאبका์०՘\x1c\x85\u1680\u3000\U0001f600\U00010400", "<|endoftext|>", "<|endof", "|>"]
    for number in range(450):
        parts += rare if number == 150 else []
        text = "".join(chosen.choice(parts) for _ in range(chosen.randint(0, 40)))
        want = [count(text[:k]) for k in range(len(text) + 1)]
        assert counter.prefixes(text) == want
        assert counter.count(text) == want[-1]
        budget = chosen.randint(0, 12)
        assert counter.measure(text, budget) == (want[-1], max(k for k, n in enumerate(want) if n <= budget))


def test_long_texts_with_rare_characters_are_not_encoded_prefix_by_prefix():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    text = "Σίσυφος שלום नमस्ते  สวัสดี<|endoftext|> the boat " * 1000
    tokenizer, counter.tokenizer = counter.tokenizer, SimpleNamespace(pre_tokenizer=counter.tokenizer.pre_tokenizer)
    total, fits = counter.measure(text, 1024)
    assert total == len(tokenizer.encode(text, add_special_tokens=False))
    counts = [len(tokenizer.encode(text[:k], add_special_tokens=False)) for k in range(fits, fits + 100)]
    assert counts[0] <= 1024 < min(counts[1:])


def test_pieces_and_sequences(spark):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, ""), (None, "no id")]
    pieces = tokenize_pieces(spark.createDataFrame(rows, "doc_id long, text string"), path("word_bpe_49k.json"), 64)
    found = pack(pieces, 64, rows_per_group=40).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want[i] += [(k, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()))
                    for k, at in enumerate(range(0, len(ids), 64))]
    assert {i: sorted(p) for i, p in by_doc.items()} == {i: sorted(p) for i, p in want.items()}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) == -(-sum(r.length for r in found) // 64)
    assert pack(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("low,high", [(1, 100), (34, 60), (51, 100), (20, 35)])
def test_lower_bound_never_exceeds_a_packing(low, high):
    lengths = np.sort(np.random.default_rng(high).integers(low, high + 1, 500))[::-1]
    sequence, _, free = best_fit_decreasing(lengths, 100)
    assert np.array_equal(np.bincount(sequence, lengths).astype(int), 100 - free)
    assert -(-lengths.sum() // 100) <= lower_bound(lengths, 100) <= len(free)


def test_the_lower_bound_decides_what_is_packed_again(spark):
    def opened(lengths):
        lengths = np.array(lengths)
        free = best_fit_decreasing(lengths, 10)[2]
        return len(free), left_open(lengths, free, 10).tolist()

    assert opened([7, 7, 7]) == (3, [True, False, False])  # half empty, but no packing is better
    assert opened([5, 4, 4, 3, 2, 2]) == (3, [True, True, True])  # two would do
    assert opened([6, 6, 4, 4]) == (2, [False, False])
    # Groups of about five rows alone need more sequences than all rows together; equal rows are spread over groups.
    rows = [(i, 0, n, "x") for i, n in enumerate([5, 4, 4, 3, 2, 2] * 40)] + [(900, 0, 5, "x")] * 40
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, group string")
    found = pack(pieces, 10, rows_per_group=20)
    assert found.columns == ["doc_id", "piece", "length", "group", "sequence_id", "offset"] and found.count() == len(rows)
    sequences = found.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max("offset").alias("last")).collect()
    total = sum(r[2] for r in rows)
    assert max(r.used for r in sequences) <= 10 and total / 10 <= len(sequences) <= 1.06 * total / 10
