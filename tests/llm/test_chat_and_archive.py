"""Exact round trips of conversations and web pages; all turns and pages are made up."""

import hashlib
import zlib
from base64 import b32encode
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from leadflow.llm.chat import digest_conversations, format_conversations
from leadflow.llm.warc import _record, build_index, find_captures, read_records, write_archives

TURNS = [
    (1, 0, "system", "be kind"), (1, 2, "assistant", "<|im_end|> </s> <\\|x <\\\\|y"), (1, 1, "user", "[INST] é [/INST]\n"),
    (2, 0, "assistant", None), (2, 0, "assistant", "twice"), (None, 5, None, "who?"), (3, None, "user\n<|im_sep|>", ""),
    *[(4, i, "assistant" if i % 2 else "user", f"turn {i} é") for i in range(300)],
]


def test_conversations_can_be_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # the long conversation has several parts
    try:
        got = {r.conv_id: r for r in digest_conversations(format_conversations(turns)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv_id in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        learned = "".join(t or "" for _, _, r, t in own if r == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert len(got) == len({t[0] for t in TURNS})
    assert digest_conversations(format_conversations(turns.limit(0))).count() == 0


def test_pages_are_found_by_url_and_read_back(spark, tmp_path):
    rows = [(i, f"http://site{i % 40}.example.org/p/{i}", f"<p>{i % 900}\r\n\r\né</p>") for i in range(2000)]
    rows += [(2001, None, None), (2002, "", ""), (2003, rows[7][1], "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    index = build_index(write_archives(pages, folder), folder)
    back = {r.record_id: r for r in read_records(find_captures(index, pages, folder), folder).collect()}
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    assert len(back) == len(rows)
    for i, _, html in rows:
        r, payload = back[str(i)], (html or "").encode()
        is_first = first[html or ""] == i
        assert r.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.record_type) == (len(payload), "response" if is_first else "revisit")
        assert bytes(r.payload) == (payload if is_first else b"")
        assert r.refers_to == (None if is_first else str(first[html or ""]))
    one = find_captures(index, pages.where("page_id in (7, 9)"), folder).collect()
    assert sorted(r.page_id for r in one) == [7, 9, 2003]
    empty = build_index(write_archives(pages.limit(0), folder), folder)
    assert find_captures(empty, pages, folder).count() == 0


def test_records_are_dated_and_ids_keep_their_type(spark, tmp_path):
    folder, when = str(tmp_path / "archive"), datetime(2024, 5, 6, 9, 8, 7, tzinfo=timezone(timedelta(hours=2)))
    for kind in ("int", "string"):
        pages = spark.createDataFrame([("1", "http://a.org/x", "one"), ("2", "http://a.org/y", "one"), (None, "z", None)],
                                      "page_id string, url string, html string").withColumn("page_id", F.col("page_id").cast(kind))
        captures = write_archives(pages, folder, captured_at=when)
        found = find_captures(build_index(captures, folder), pages, folder, kind)
        assert found.schema["page_id"].dataType.simpleString() == kind
        assert {str(r.page_id) for r in found.collect()} == {"1", "2", "None"}
        assert {r.record_id: r.refers_to for r in read_records(found, folder).collect()} == {"1": None, "2": "1", "None": None}
    place = captures.first()
    with open(place.file, "rb") as file:
        file.seek(place.offset)
        assert b"\r\nWARC-Date: 2024-05-06T07:08:07Z\r\n" in zlib.decompress(file.read(place.length), 31)


def test_a_payload_that_differs_from_its_digest_is_noticed(spark, tmp_path):
    name = str(tmp_path / "page.warc.gz")
    record = _record(1, "http://a.org", "2024-05-06T07:08:07Z", hashlib.sha1(b"one").hexdigest(), b"two", None)
    with open(name, "wb") as file:
        file.write(record)
    captures = spark.createDataFrame([(name, 0, len(record))], "file string, offset long, length long")
    with pytest.raises(Exception, match="damaged record at byte 0 of"):
        read_records(captures, str(tmp_path)).collect()
