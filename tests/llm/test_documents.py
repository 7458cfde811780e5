"""Document operators against plain Python, on made-up rows with nulls, repeats and clashing names."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from leadflow.llm.decontaminate import find_benchmark_text
from leadflow.llm.licences import RULES, scan_licences
from leadflow.llm.line_dedup import drop_repeated_lines
from leadflow.llm.quality import fit_importance, judge_quality
from leadflow.llm.sharding import _curve, assign_shards, write_shards
from leadflow.llm.simhash import keep_one_of_each_group, near_duplicate_groups

HEADER = "  This Header stands over many of the pages, É included  "
STORY = "one small boat left the old harbour at dawn and nobody on the pier saw it go past the light " * 3
# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, id int, lines int, n_words int, shard int, words string"
TEXTS = [
    (1, f"{HEADER}\nalpha\n\nbeta"), (2, f"gamma\n{HEADER.upper().replace('É', 'É')}"), (3, HEADER.strip()),
    (4, f"{HEADER}\n{HEADER}\ndelta"), (5, HEADER), (6, None), (7, ""), (8, "\n"), (None, f"{HEADER}\nnobody's"),
    (9, STORY), (10, STORY), (11, STORY.replace("nobody", "no one")), (11, STORY.replace("nobody", "no one")),
    (12, "word " * 5000), (13, " \t\n\x0b\f\r"), (14, "Released under the MIT License."), (15, "ab cd"), (16, "AB  cd"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 0, 0, 0, 0, "w") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_that_five_documents_share_stay_in_the_last(docs, nothing):
    holders = defaultdict(set)
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            holders[lowered(line.strip(" \t\n\x0b\f\r"))].add(i)
    want = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lowered(x.strip(" \t\n\x0b\f\r"))) < 40 or len(holders[k]) < 5
                or max(h for h in holders[k] if h is not None) == i]
        want.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(docs)
    assert set(docs.columns) < set(got.columns)
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == Counter(want)
    assert drop_repeated_lines(nothing).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_comparison_of_all_pairs(docs, nothing):
    prints = [fingerprint(t) for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    first = defaultdict(list)
    for (i, _), g in zip(TEXTS, group):
        first[g] += [i] if i is not None else []
    want = Counter((i, f"{p:016x}", min(first[g], default=None)) for (i, _), p, g in zip(TEXTS, prints, group))
    got = near_duplicate_groups(docs).select("id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    assert near_duplicate_groups(nothing).count() == 0
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_unrelated_texts_stay_without_an_id_and_with_the_same_id(spark):
    other = "a red kite circled over the quarry while two men loaded stones on a cart and sang " * 3
    rows = [(None, STORY), (None, STORY), (None, other), (7, HEADER), (7, "word " * 50), (7, "word " * 50)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(set(rows))


def test_quality_statistics_and_verdict(spark, docs, nothing):
    trusted = spark.createDataFrame([(9,), (10,), (None,), (999,)], "doc_id long")
    importance = fit_importance(docs, trusted, buckets=64)
    rows = judge_quality(docs, importance, min_score=-9.0).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    want = []
    for i, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        full = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(full) - len(set(full)), len(covered), failed, not failed))
    assert Counter(map(tuple, rows)) == Counter(want)
    assert fit_importance(nothing, trusted, buckets=8) == [0.0] * 8
    assert judge_quality(nothing, importance).count() == 0


def test_quality_score_tells_labelled_documents_apart(spark):
    """Made-up texts: half of the good ones are trusted, the others are judged without a label."""
    good = [(i, " ".join(f"the river runs past mill {(i * k) % 97} and field" for k in range(1, 9))) for i in range(60)]
    bad = [(100 + i, " ".join(f"BUY!! {(i * k) % 97} $$$ now###" for k in range(1, 15))) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    importance = fit_importance(docs, docs.where("doc_id < 30").select("doc_id"))
    kept = {r.doc_id for r in judge_quality(docs, importance).where("not base_failed and kept").collect()}
    judged = {r.doc_id for r in judge_quality(docs, importance).where("not base_failed").collect()}
    assert kept == {i for i in judged if i < 100} and len(judged) > 60


def test_benchmark_words_are_found_wherever_a_window_occurs(spark, docs, nothing):
    items = [(1, "The OLD harbour at dawn, and nobody on the pier saw it go!"), (2, "ab cd"), (3, None), (4, "..."),
             (5, "ab cd"), (None, "alpha")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
    windows = defaultdict(set)
    for i, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].update([] if i is None else [str(i)])
    want = []
    for i, text in TEXTS:
        words, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        want.append((i, len(words), len(hit), tuple(sorted(found))))
    for block in (4_000_000, 20):  # in one block, and in several
        got = find_benchmark_text(docs, benchmark, max_block_bytes=block)
        rows = got.select("doc_id", "n_words", "n_hit", "item_ids").collect()
        assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in rows) == Counter(want)
    assert find_benchmark_text(nothing, benchmark).count() == 0
    assert find_benchmark_text(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_licences(spark, nothing):
    header = ('# Licensed under the Apache License, Version 2.0 (the "License");\n'
              "# you may not use this file except in compliance with\n# the License.\n")
    texts = [header, "no stop\nReleased under the MIT License.", "All rights reserved.", "licensed", "", None,
             "Licensed under CC BY-NC 4.0. Released under the MIT license. Released under the MIT license."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.licences, r.unmatched_sentences) for r in scan_licences(docs).collect()}
    assert got == {0: (["Apache-2.0"], []), 1: (["MIT"], []), 2: ([], ["all-rights-reserved"]), 3: ([], []),
                   4: ([], []), 5: ([], []), 6: (["MIT", "CC-BY-NC-4.0"], [])}
    assert scan_licences(nothing).count() == 0


COPYRIGHT = "Copyright (c) 2020 A. Holder\n"  # made up for the test
GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
LESSER = GPL.replace("GNU General", "GNU {3} General").format(";", ";", "{1}", "{0}")
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("GPL-3.0-or-later", GPL.format(":", ",", 3)), ("GPL-3.0-or-later", GPL.format(";", ";", 3)),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)), ("GPL-2.0-or-later", GPL.format(":", ",", 2)),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License version 2."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", CREATIVE_COMMONS.format("Attribution")),
    ("CC-BY-SA-4.0", CREATIVE_COMMONS.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial")),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("LGPL-2.1-or-later", LESSER.format("Lesser", "2.1")), ("LGPL-3.0-or-later", LESSER.format("Lesser", "3")),
    ("AGPL-3.0-or-later", LESSER.format("Affero", "3")),
    ("LGPL-2.1-only", "Released under the GNU Lesser General Public License, version 2.1 only."),
    ("LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-only"), ("AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-only"),
    ("CC0-1.0", """To the extent possible under law, the person who associated CC0 with
this work has waived all copyright and related or neighboring rights to this work."""),
]


def test_every_licence_is_found_by_its_standard_header(spark):
    assert {name for name, _ in HEADERS} == {name for name, _ in RULES}
    rows = []
    for name, header in HEADERS:
        for notice in (header, COPYRIGHT + "\n" + header, COPYRIGHT + header):
            for before, mark, after in (("", "", ""), ("/*\n", " * ", "\n */\nint x;"), ("", "# ", "\nimport os"),
                                        ("", ";; ", ""), ("", "// ", ""), ("", "dnl ", ""), ("<!--\n", "  ", "\n-->")):
                lines = "\n".join((mark + line).rstrip() for line in notice.split("\n"))
                rows.append((name, before + lines + after))
    found = scan_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.text, r.licences, r.unmatched_sentences) for r in found if r.licences != [r.name]
            or r.unmatched_sentences] == []


def test_licences_are_found_by_their_names_in_grants(spark):
    endorse = BSD + """
3. Neither the name of Example Boats Ltd. nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission."""
    cases = [
        (endorse.replace("Ltd.", "Ltd"), ["BSD-3-Clause"]), (endorse, ["BSD-3-Clause"]),
        ("// SPDX-License-Identifier: MIT\n// Copyright (c) 2020 A. Holder\nint x;", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause)", ["BSD-3-Clause", "GPL-2.0-or-later"]),
        ("/* SPDX-License-Identifier: GPL-2.0 */", ["GPL-2.0-only"]),
        ("Boats is distributed under the terms of the MIT license, see LICENSE for more.", ["MIT"]),
        ("All of it is available under the Apache License 2.0.", ["Apache-2.0"]),
        ("Licensed under either of the Apache License, Version 2.0 or the MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("You may modify it under the terms of the GNU GPL v3 or later.", ["GPL-3.0-or-later"]),
        ("This file is not licensed under the MIT license.", []), ("It isn't released under the Apache License 2.0.", []),
        ("We never released under the GPLv3; ask us.", []), ("The MIT license is short.", []),
        ("Licensed under the mitigation plan.", []), ("licensed under " * 20_000, []),
        ("Released under the MIT license or " * 3_000, ["MIT"]), ("SPDX-License-Identifier:", []),
    ]
    found = scan_licences(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "n int, text string"))
    got = {r.n: r.licences for r in found.collect()}
    assert [(t[:200], got[i], want) for i, (t, want) in enumerate(cases) if got[i] != want] == []


def test_shards_are_even_gapless_and_readable(spark, docs, nothing, tmp_path):
    rows = spark.range(1000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 7)) as source",
                                        "if(id = 5, null, id * id) as size")
    got = assign_shards(rows, ["source", "size"], 7, rows_per_run=50)
    shards = defaultdict(list)
    for r in got.collect():
        shards[r.shard].append(r.slot)
    assert sorted(map(len, shards.values())) == [142, 143, 143, 143, 143, 143, 143]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    write_shards(got, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 1000 and back.select("doc_id").distinct().count() == 1000
    assert assign_shards(docs, ["text", "id"], 4).select("doc_id").count() == len(TEXTS)
    assert assign_shards(nothing, ["text"], 4).count() == 0


def test_the_curve_visits_neighbouring_cells(spark):
    """Each step along the curve changes one coordinate by one, through all cells of the grid."""
    for axes, bits in ((["x", "y"], 4), (["x", "y", "z"], 3)):
        grid = spark.range(2 ** (bits * len(axes))).select(
            *[F.expr(f"cast(shiftright(id, {bits * i}) & {2**bits - 1} as int)").alias(a) for i, a in enumerate(axes)])
        turned, curve = _curve(axes, bits)
        cells = [tuple(r)[:-1] for r in sorted(grid.withColumn("turned", turned).select(*axes, curve.alias("at")).collect(), key=lambda r: r.at)]
        assert len(set(cells)) == 2 ** (bits * len(axes))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_a_filter_reads_few_shards(spark):
    """Sources that begin alike are told apart, as are days; a filter on either column leaves most shards out."""
    rows = spark.range(6400).selectExpr(
        "id as doc_id", "concat('common_crawl_', char(97 + cast(id % 8 as int))) as source", "date_add(date'2026-01-01', cast(hash(id) % 365 as int)) as day")
    got = assign_shards(rows, ["source", "day"], 64)
    shards = [r.n for r in got.groupBy("source").agg(F.countDistinct("shard").alias("n")).collect()]
    assert len(shards) == 8 and max(shards) <= 24
    assert got.where("day between date'2026-03-01' and date'2026-03-05'").select("shard").distinct().count() <= 24
