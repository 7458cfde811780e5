"""Recognition of licences from the sentences of a text.

Comment marks go, the text is cut into sentences, each sentence is normalised and
looked up among known licence sentences, some of which have a gap for names. Sentences that
grant rights under a licence they name, and SPDX tags, count by that name. The
sequence of identifiers found is matched against licence rules. Rules are tried in order: longer and stricter ones come first and
use up their identifiers, so a part of a long licence is not reported again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column, let, unpacked, whole_row

# Known licence sentences, normalised, and their identifiers. A colon or semicolon ends a sentence too.
SENTENCES = {
    "licensed under the apache license version 2 0 the license": "apache-2-header",
    "you may not use this file except in compliance with the license": "apache-2-comply",
    "you may obtain a copy of the license at": "licence-copy-at",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to "
    "the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all "
    "copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the "
    "distribution": "bsd-binary",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}

# The licences of the GNU family and the versions that their headers name.
GNU = {"gpl": ("gnu general public license", ["2", "3"]),
       "lgpl": ("gnu lesser general public license", ["2 1", "3"]),
       "agpl": ("gnu affero general public license", ["3"])}
for _short, (_name, _versions) in GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the {_name} as published by the free software foundation"
    SENTENCES[_terms] = f"{_short}-terms"
    for _version in _versions:
        _later = f"either version {_version} of the license or at your option any later version"
        SENTENCES[_later] = f"version-{_version.replace(' ', '.')}-later"
        SENTENCES[f"{_terms} {_later}"] = f"{_short}-{_version.replace(' ', '.')}-later"

# Sentences with a gap, mostly for names: beginning, end, identifier.
GAPS = [
    ("neither the name of ", " may be used to endorse or promote products derived from this software without "
     "specific prior written permission", "bsd-endorse"),
    ("the names of ", " may not be used to endorse or promote products derived from this software without "
     "specific prior written permission", "bsd-endorse"),
    ("to the extent possible under law ", " waived all copyright and related or neighboring rights to this work", "cc0"),
]

# What a licence is called where a sentence or an SPDX tag names it, normalised.
NAMES = {
    "apache license version 2 0": "apache-2-short", "apache license 2 0": "apache-2-short",
    "apache 2 0 license": "apache-2-short", "apache 2 0": "apache-2-short",
    "apache 2 license": "apache-2-short", "apache license v2 0": "apache-2-short",
    "mit license": "mit-short", "mit licence": "mit-short", "mit": "mit-short",
    "isc license": "isc-short", "isc": "isc-short",
    "bsd 2 clause license": "bsd-2-short", "2 clause bsd license": "bsd-2-short", "bsd 2 clause": "bsd-2-short",
    "simplified bsd license": "bsd-2-short",
    "bsd 3 clause license": "bsd-3-short", "3 clause bsd license": "bsd-3-short", "bsd 3 clause": "bsd-3-short",
    "new bsd license": "bsd-3-short", "modified bsd license": "bsd-3-short",
    "mozilla public license version 2 0": "mpl-2", "mozilla public license 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2", "mpl 2 0": "mpl-2", "unlicense": "unlicense",
    "cc0 1 0 universal": "cc0", "cc0 1 0": "cc0", "cc0": "cc0", "creative commons zero v1 0 universal": "cc0",
}
# Conditions of Creative Commons licences: in short, and in words.
for _short, _long in {"": "", " sa": " sharealike", " nc": " noncommercial", " nc sa": " noncommercial sharealike"}.items():
    _id = f"cc-by{_short.replace(' ', '-')}-4"
    NAMES |= {f"cc by{_short} 4 0": _id, f"creative commons attribution{_long} 4 0 international": _id}
for _short, (_name, _versions) in GNU.items():
    for _version in _versions:
        _id, _spdx = f"{_short}-{_version.replace(' ', '.')}", _version if " " in _version else f"{_version} 0"
        _called = [f"{_name} version {_version}", f"{_name} v{_version}", f"{_name} {_version}", f"gnu {_short} version {_version}",
                   f"gnu {_short} v{_version}", f"{_short} version {_version}", f"{_short} v{_version}", f"{_short}v{_version}",
                   f"{_short} {_version}", f"{_short} {_spdx}"]
        NAMES |= {f"{c}{only}": f"{_id}-short" for c in _called for only in ("", " only")}
        NAMES |= {f"{c}{later}": f"{_id}-later" for c in _called
                  for later in (" or later", " or any later version", " or at your option any later version")}

# Licence rules in the order in which they are tried: licence, identifiers in sequence.
RULES = [
    ("Apache-2.0", ["apache-2-header", "apache-2-comply", "licence-copy-at"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-comply"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-short"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-short"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-3-short"]),
    ("BSD-2-Clause", ["bsd-2-short"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version-3-later"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2-later"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-2.0-only", ["gpl-2-short"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1-later"]),
    ("LGPL-3.0-only", ["lgpl-3-short"]),
    ("LGPL-2.1-only", ["lgpl-2.1-short"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "version-3-later"]),
    ("AGPL-3.0-only", ["agpl-3-short"]),
    ("MPL-2.0", ["mpl-2"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC0-1.0", ["cc0"]),
]

# What stands before the words of a line: white space, punctuation, and comment marks that are letters.
LINE_START = r"(?im)^[^\p{L}\p{N}\n]*(?:(?:dnl|rem|c)(?=\s)[^\p{L}\p{N}\n]*)?"
COPYRIGHT_LINE = r"(?im)^copyright[ \t]*(?:\(c\)|©|\d{4}).*$"
# The stops in "v. 2.0" and "Example Inc. nor" end no sentence.
SENTENCE_END = (r"(?<=[.!?;:])(?!(?<=\b[vV]\.)\s+\d)(?!(?<=\b(?:Inc|Ltd|Co|Corp)\.)\s+[a-z])\s+"
                r"|\n\s*\n")
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*"
# What may stand between the words that grant rights and a name, and between two names.
GRANT = (r"\b(?:licensed|released|distributed|available|published|provided|modify it) under"
         r"(?: (?:either|both)(?: of)?)?(?: the)?(?: terms(?: and conditions)? of)?(?: either)?(?: (?:the|a|an))? ")
NEXT_NAME = r"\G(?: license)? (?:or|and|and or)(?: the)? "
# Before "under", these deny the grant.
DENIAL = r"\b(?:not|no|never|nor|neither|cannot|without|formerly|previously|[a-z]+n t)\b"


def _normal(sentence: Column) -> Column:
    """Lower-case letters and digits in single spaces; comment marks and punctuation go."""
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _identifiers(text: Column, sentences: dict[str, str]) -> Column:
    """The identifiers of the licence sentences of ``text`` in order.

    A sentence may run over several lines, each with a comment mark. A line without
    words ends it, and so does the end of a copyright line. A sentence that is not
    known as a whole may be a licence line after a line without a full stop, so its
    lines are looked up too.
    """
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])

    named = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    name = f"(?:{GRANT}|{NEXT_NAME})({'|'.join(sorted(NAMES, key=len, reverse=True))})\\b"

    def of_words(words: Column) -> Column:
        """The identifier of a whole sentence, or those of the licences under which it grants rights."""
        whole = F.coalesce(F.element_at(known, words), *[
            F.when(words.startswith(start) & words.endswith(end), F.lit(identifier)) for start, end, identifier in GAPS])
        granted = words.contains(" under ") & ~F.substring_index(words, " under ", 1).rlike(DENIAL)
        return F.when(granted & whole.isNull(), F.transform(
            F.regexp_extract_all(words, F.lit(name), 1), lambda n: F.element_at(named, n))).otherwise(
            F.array_compact(F.array(whole)))

    def look_up(part: Column) -> Column:
        return let(_normal(part), of_words)

    def of_sentence(s: Column) -> Column:
        return F.when(~s.contains("\n"), look_up(s)).otherwise(let(look_up(s), lambda found: F.when(
            F.size(found) > 0, found).otherwise(F.flatten(F.transform(F.split(s, "\n"), look_up)))))

    text = F.when(text.contains("SPDX"), F.regexp_replace(F.regexp_replace(text, r"(?<=\d)\+", " or later"),
                                                           SPDX_TAG, "\n\nLicensed under ")).otherwise(text)
    plain = F.regexp_replace(F.regexp_replace(text, LINE_START, ""), COPYRIGHT_LINE, "$0\n")
    return F.flatten(F.transform(F.split(plain, SENTENCE_END), of_sentence))


def scan_licences(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licence_sentences``, ``licences`` and ``unmatched_sentences``.

    ``licence_sentences`` has the identifiers found, in order and with repeats.
    ``licences`` has each licence whose rule matches, once, in the order of the rules.
    ``unmatched_sentences`` has the identifiers that no rule used: a licence that is
    incomplete or not known. A null or empty text has none of them. The result
    columns replace input columns of their names. Rows are scanned one by one,
    without a shuffle.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    # A one-element array, exploded, keeps the optimizer from repeating the search for each use.
    found = docs.select(whole_row(docs), F.explode(F.array(_identifiers(
        F.coalesce(column(docs, text_col), F.lit("")), sentences))).alias("found"))
    # Each identifier stands between two bars; a matched sequence leaves a gap that no rule spans.
    df = found.select("row", "found", F.array().cast("array<string>").alias("licences"),
                      F.concat(F.lit("|"), F.array_join("found", "||"), F.lit("|")).alias("left"))
    for name, identifiers in rules:
        pattern = "".join(f"|{i}|" for i in identifiers)
        df = df.select("row", "found",
                       F.when(F.col("left").contains(pattern), F.array_append("licences", F.lit(name)))
                       .otherwise(F.col("licences")).alias("licences"),
                       F.replace("left", F.lit(pattern), F.lit(" ")).alias("left"))
    left = F.filter(F.split("left", r"[| ]+"), lambda x: x != "")
    return df.select(*unpacked(docs.columns, {
        "licence_sentences": F.col("found"), "licences": F.array_distinct("licences"),
        "unmatched_sentences": left}))
