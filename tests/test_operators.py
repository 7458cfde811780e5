"""Boundary cases for the operators, on small rows built here.

All names, texts, replies and signatures below are made up for the tests.
"""

import hashlib
import hmac
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.functions.text import chunk_pieces, clean_html, file_lead_id, sanitize
from leadflow.functions.leads import typed_date, engagement_score
from leadflow.functions.json import strict_json
from leadflow.operators import actions as A
from leadflow.operators.ranking import global_rank
from leadflow.sources.store import TableStore


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_chunk_counts_at_boundaries(spark):
    texts = ["x" * n for n in (0, 20, 21, 270, 271, 3677, 4521)]
    got = [r[0] for r in one_col(spark, texts).select(F.size(chunk_pieces(F.col("v")))).collect()]
    assert got == [0, 0, 1, 1, 2, 15, 19]


def test_chunk_windows_are_stripped_and_overlap(spark):
    text = ("a" * 240) + "  " + ("b" * 100)
    pieces = one_col(spark, [text]).select(chunk_pieces(F.col("v"))).first()[0]
    assert pieces[0] == text[:300].strip()
    assert pieces[1] == text[250:550].strip()


def test_clean_html_decodes_entities_once(spark):
    rows = one_col(spark, ["&amp;lt;", "a&amp;nbsp;b", "<p>Hi&#39;s</p>", None, "x<br/>y"])
    got = [r[0] for r in rows.select(clean_html(F.col("v"))).collect()]
    assert got == ["&lt;", "a b", "Hi's", "", "x y"]


def test_sanitize_removes_prompt_breaking_characters(spark):
    rows = one_col(spark, ['say "hi" {x} <b>\\n  two  spaces ', None])
    safe, tool = rows.select(sanitize(F.col("v")), sanitize(F.col("v"), True)).first()
    assert safe == "say 'hi' (x) b\\n two spaces"
    assert tool == "say 'hi' (x) bn two spaces"
    assert rows.select(sanitize(F.col("v"))).collect()[1][0] == ""


def test_file_lead_ids(spark):
    names = ["lead_007_gong.txt", "lead_22400.txt", "lead_x12_03.txt", "call_12_a.txt",
             "notes.txt", "lead_.txt"]
    got = [r[0] for r in one_col(spark, names).select(file_lead_id(F.col("v"))).collect()]
    assert got == [7, 22400, 0, 12, 0, 0]


def test_typed_dates(spark):
    raw = ["3/5/2026", "13/5/2026", "2026-02-30", "2026-5-3", "2026-05-03T10:00:00", "junk", None]
    got = [r[0] for r in one_col(spark, raw).select(typed_date(F.col("v")).cast("string")).collect()]
    assert got == ["2026-03-05", "2026-05-13", None, "2026-05-03", "2026-05-03", None, None]


def test_engagement_null_count_scores_100(spark):
    df = spark.createDataFrame([(1, 1, 1, 20), (None, 0, 0, 20), (4, 1, 23, 12), (0, 0, 0, None)],
                               "d int, e int, v int, days int")
    got = [r[0] for r in df.select(engagement_score(F.col("d"), F.col("e"), F.col("v"),
                                                    F.col("days"))).collect()]
    assert got == [28, 100, 100, 0]


REPLIES = [
    ('{"top_signals": ["asked for a quote"], "score": 91, "reasoning": "keen", "tier": "Hot"}', 91, "Hot", None),
    ('```\n{"tier": "Warm", "score": 64}\n```', 64, "Warm", None),
    ('{"score": 12}', 12, "Cold", None),
    ("The lead looks fine to me.", 0, "Cold", "No JSON object found in response"),
    ('{"score": 12}] and more', 12, "Cold", None),
    ('Sure: {"score": "71"} thanks', 71, "Hot", None),
    ('{"score": 140.7, "tier": "hot"}', 100, "Hot", None),
    ('{"score": 5, "tier": "Hot"}', 5, "Hot", None),
    ('{"score": "85.5"}', 0, "Cold", "Invalid score value: '85.5'"),
    ("{'score': 85}", 0, "Cold", "JSON parse failed after regex extraction"),
    ('{"score": 1}{"score": 2}', 0, "Cold", "JSON parse failed after regex extraction"),
    ('{"score": true}', 1, "Cold", None),
    ('{"tier": "Warm"}', 0, "Cold", "Invalid score value: None"),
]


RULE_CASES = [
    # Silent for 400 days: capped at 20, then 5; the proposal lifts the score to 70.
    ("Proposal Sent", "2025-03-01", "Buyer", "kim@a.example", 33, 70,
     ["stale_lead", "very_stale_lead", "contract_sent"]),
    # Lost last week: only the cap of 10 applies.
    ("closed lost", "2026-03-29", "Analyst", "lou@b.example", 58, 10, ["closed_lost"]),
    # Churned, no address, but a chief officer: 0, then at least 40.
    ("Churned", "2026-04-01", "Chief Data Officer", "", 91, 40,
     ["disqualified", "no_contact_info", "executive_sponsor"]),
    # Silent for 181 days exceeds 180; 180 days would not.
    ("Discovery", "2025-10-08", "Planner", "mo@c.example", 77, 20, ["stale_lead"]),
    ("Discovery", "2025-10-09", "Planner", "mo@c.example", 77, 77, []),
]


SECRET = "unit-test-secret"


def _sign(body):
    return "sha256=" + hmac.new(SECRET.encode(), body.encode(), hashlib.sha256).hexdigest()


def test_webhook_validation_order(spark):
    ok = json.dumps({"event": "e", "data": {"lead_id": "7", "score": 70, "action_type": "alert"}})
    high = json.dumps({"event": "e", "data": {"lead_id": "7", "score": 101, "action_type": "alert"}})
    rows = [("r1", ok, None), ("r2", ok + " ", _sign(ok)), ("r3", high, _sign(high)),
            ("r4", "not json", None), ("r5", ok, _sign(ok)), ("r5", ok, _sign(ok))]
    df = spark.createDataFrame([(r, "2026-01-01 00:00:00", b, s) for r, b, s in rows],
                               "request_id string, received_at string, body string, signature string") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.request_id: r for r in A.validate_requests(df, SECRET).collect()}
    assert len(got) == 5
    assert (got["r1"].status_code, got["r1"].error_kind) == (401, "missing_signature")
    assert (got["r2"].status_code, got["r2"].error_kind) == (401, "invalid_signature")
    assert (got["r3"].status_code, got["r3"].error_kind) == (422, "invalid_data")
    assert (got["r4"].status_code, got["r4"].error_kind) == (422, "invalid_envelope")
    assert got["r5"].status_code == 200 and got["r5"].action_type == ["alert"]


def test_alert_gate_threshold(spark):
    df = spark.createDataFrame([("a", "1", 69, ["alert"]), ("b", "2", 70, ["alert"])],
                               "request_id string, lead_id string, score int, action_type array<string>")
    got = {r.request_id: r for r in A.gate_alerts(df).collect()}
    assert got["a"].status == "skipped" and got["a"].reason == "score 69 < threshold 70"
    assert got["b"].status == "sent" and got["b"].reason is None


def test_upsert_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], "k string, v int, seq int")
    again = spark.createDataFrame([("b", 3, 2), ("b", 4, 3), ("c", 5, 1)], "k string, v int, seq int")
    store.upsert(first, "t", "k", ["seq"])
    store.upsert(again, "t", "k", ["seq"])
    once = sorted(store.read("t").collect())
    store.upsert(again, "t", "k", ["seq"])
    assert sorted(store.read("t").collect()) == once
    assert sorted((r.k, r.v) for r in once) == [("a", 1), ("b", 4), ("c", 5)]


def test_strict_json_takes_one_complete_document(spark):
    texts = ['{"a":1}', ' [1] ', '{"a":1}] junk', '1} junk', '{"a":1} {"b":2}', "{'a':1}", None]
    got = [r[0] for r in one_col(spark, texts).select(strict_json(F.col("v")).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_global_rank_is_gapless_over_many_rows(spark):
    rows = spark.range(1_000_000, numPartitions=8).select(
        F.pmod(F.xxhash64("id"), F.lit(101)).cast("int").alias("score"), F.col("id").cast("string").alias("key"),
        F.repeat(F.lit("x"), 40).alias("wide"))
    order = [F.desc("score"), F.asc("key")]
    ranked = global_rank(rows, order, {"_s": F.col("score"), "_p": F.substring("key", 1, 3)},
                         [F.desc("_s"), F.asc("_p")])
    previous = Window.partitionBy(F.floor((F.col("rank") - 1) / 100_000)).orderBy("rank")
    wrong = ranked.withColumns({"s": F.lag("score").over(previous), "k": F.lag("key").over(previous)}).where(
        "s < score or (s = score and k >= key)").count()
    total, distinct, least, most = ranked.agg(
        F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert (total, distinct, least, most, wrong) == (1_000_000, 1_000_000, 1, 1_000_000, 0)


def test_interrupted_write_does_not_block_the_next(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    good = spark.createDataFrame([(1,)], "v int")
    bad = good.select(F.raise_error(F.lit("made to fail")).cast("int").alias("v"))
    store.replace(good, "t")
    with pytest.raises(Exception):
        store.replace(bad, "t")
    assert store.read("t").count() == 1
    store.replace(good.unionAll(good), "t")
    assert store.read("t").count() == 2


def test_fan_out_marks_missing_and_unknown_actions(spark):
    df = spark.createDataFrame(
        [("a", "1", ["alert", "dance"]), ("b", "2", []), ("c", "3", None), ("d", "4", [""])],
        "request_id string, lead_id string, action_type array<string>")
    got = sorted(((r.request_id, r.action_i, r.action, r.status, r.reason) for r in A.fan_out_actions(df).collect()), key=str)
    skipped = (None, None, "skipped", "no action_type provided")
    assert got == [("a", 0, "alert", "dispatch", None), ("a", 1, "dance", "error", "unknown action type: dance"),
                   ("b", *skipped), ("c", *skipped), ("d", *skipped)]
