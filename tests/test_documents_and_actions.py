"""Documents, contexts, assignments and reports against values worked out by hand.

All names, texts and scores are made up for the tests.
"""

import hashlib
import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from leadflow.operators import actions as A
from leadflow.operators import documents as D
from leadflow.operators import retrieval as RT
from leadflow.plans import jobs
from leadflow.schemas import CRM_LEADS, TABLES
from leadflow.sources import files

NOON = datetime(2026, 5, 4, 12)


# ---- raw files -------------------------------------------------------------------

def test_csv_export_with_quotes_and_line_breaks(spark, tmp_path):
    header = ",".join(f.name for f in CRM_LEADS)
    values = {"id": "7", "name": '"Ode, Ltd ""North"""', "notes": '"first\nsecond"', "annual_revenue": "5"}
    row = ",".join(values.get(f.name, "") for f in CRM_LEADS)
    (tmp_path / "leads.csv").write_text(f"{header}\n{row}\n")
    got = files.read_leads_csv(spark, str(tmp_path / "leads.csv")).collect()
    assert [(r.id, r.name, r.notes, r.annual_revenue, r.email) for r in got] == [
        (7, 'Ode, Ltd "North"', "first\nsecond", 5, None)]


def test_text_and_json_files(spark, tmp_path):
    (tmp_path / "lead_3.txt").write_text("one\r\ntwo\n")
    (tmp_path / "thread.json").write_text('{"messages": []}')
    calls, threads = files.read_calls(spark, str(tmp_path)), files.read_email_threads(spark, str(tmp_path))
    assert [(r.file_name, r.content) for r in calls.collect()] == [("lead_3.txt", "one\r\ntwo\n")]
    assert [(r.file_name, r.raw_json) for r in threads.collect()] == [("thread.json", '{"messages": []}')]
    (tmp_path / "leads.json").write_text('[{"id": 1,\n "name": "Ada"}, {"id": 2}]')
    assert [tuple(r) for r in files.read_leads_json(spark, str(tmp_path / "leads.json")).orderBy("id").collect()] == [
        (1, "Ada"), (2, None)]


# ---- documents and chunks ----------------------------------------------------------

def _message(body, **headers):
    return {"payload": {"headers": [{"name": n, "value": v} for n, v in headers.items()], "body": {"data": body}}}


def test_threads_calls_and_their_chunks(spark):
    thread = json.dumps({"messages": [_message("<p>Hello&amp;</p>", Date="Mon", From="kai@a.example"),
                                      _message("bye", From="lin@b.example")], "_crm_enrichment": {"lead_id": 12}})
    threads = spark.createDataFrame([("t.json", thread, NOON), ("bad.json", "[]", NOON), ("x.json", "{", NOON)],
                                    TABLES["email_threads"])
    calls = spark.createDataFrame([("lead_5_a.txt", "word " * 12, NOON), ("lead_5.md", "no", NOON)],
                                  TABLES["call_transcripts"])
    docs = D.raw_transcripts(calls, D.parse_threads(threads))
    text = "[Mon] FROM: kai@a.example\nHello&\n\n---\n\n[unknown] FROM: lin@b.example\nbye"
    assert {tuple(r) for r in docs.collect()} == {
        ("lead_5_a.txt", 5, "gong_transcript", "word " * 12, 60), ("t.json", 12, "gmail_api", text, len(text))}
    assert {tuple(r) for r in D.rejected_threads(D.parse_threads(threads)).collect()} == {
        ("bad.json", "not_object"), ("x.json", "invalid_json")}

    chunks = D.transcript_chunks(docs.where("lead_id = 5"), size=40, overlap=10)
    assert [tuple(r) for r in chunks.orderBy("chunk_i").collect()] == [
        ("transcript_lead_5_a_0", "5", "transcript", 0, ("word " * 8).strip()),
        ("transcript_lead_5_a_1", "5", "transcript", 1, ("word " * 6).strip())]
    notes = D.note_chunks(spark.createDataFrame([("8", "a note of over twenty letters")], "lead_id string, text string"))
    assert [tuple(r) for r in notes.collect()] == [
        ("lead_8_note_0", "8", "lead_notes", 0, "a note of over twenty letters")]
    assert {tuple(r) for r in D.source_counts(docs, chunks.unionByName(notes)).collect()} == {
        ("document", "gong_transcript", 1), ("document", "gmail_api", 1), ("chunk", "transcript", 2),
        ("chunk", "lead_notes", 1)}


def test_contexts_list_the_closest_chunks_first(spark):
    index = RT.embed_chunks(spark.createDataFrame(
        [("a", "1", "blue boats sail"), ("b", "1", "planner likes boats"), ("c", "2", 'lead "context" {signals}')],
        "id string, lead_id string, text string"))
    leads = spark.createDataFrame([("1", None, "Planner", "likes boats"), ("3", "Oak", None, None)],
                                  "lead_id string, company_name string, job_title string, notes string")
    assert {r.lead_id: r.context for r in RT.scoring_context(index, leads).collect()} == {
        "1": "  [1] planner likes boats\n\n  [2] blue boats sail", "3": RT.NO_SCORING_CONTEXT}
    ids = spark.createDataFrame([("2",), ("3",)], "lead_id string")
    assert {r.lead_id: r.context for r in RT.analyst_context(index, ids).collect()} == {
        "2": "Chunk 1: lead 'context' (signals)", "3": "No transcript context found for lead_id: 3"}
    assert {tuple(r) for r in RT.lead_buying_context(index, ids).collect()} == {
        ("2", 'lead "context" {signals}', 1), ("3", "", 0)}


# ---- actions -------------------------------------------------------------------------

REQUEST = ("request_id string, received_at timestamp, lead_id string, score int, action_type array<string>, "
           "rep string, priority string, reason string, company string, contact string")


def test_assignments_and_crm_events(spark):
    pools = spark.createDataFrame([("high", "hana", 0), ("low", "lee", 1), ("low", "lars", 0), ("low", "lou", 2)],
                                  TABLES["rep_pools"])
    both = ["assign", "update_crm"]
    requests = spark.createDataFrame([
        ("r1", NOON, "1", 80, both, "own", "high", "why", "Oak", "Ana Maria  Ruiz"),
        ("r2", NOON, "2", 59, both, "", "high", None, None, None),
        ("r3", NOON, "3", 40, both, None, "unheard", None, None, "Bo"),
        ("r4", NOON, "4", 39, ["update_crm"], None, "high", None, None, None)], REQUEST)
    low = ["lars", "lee", "lou"][int(hashlib.md5(b"3").hexdigest()[:8], 16) % 3]
    second = int((NOON - datetime(1970, 1, 1)).total_seconds())
    assigned = A.assign_reps(requests, pools)
    assert {(r.id, r.rep) for r in assigned.collect()} == {
        (f"asgn_1_{second}", "own"), (f"asgn_2_{second}", "hana"), (f"asgn_3_{second}", low)}
    events = {r.lead_id: r for r in A.crm_events(requests, pools).collect()}
    assert [(events[i].stage.split()[0], events[i].rep) for i in "1234"] == [
        ("SQL", "own"), ("Prospect", "hana"), ("Prospect", low), ("Lead", "unassigned")]
    assert (events["1"].payload.firstname, events["1"].payload.lastname) == ("Ana", "Maria Ruiz")
    assert (events["3"].payload.firstname, events["3"].payload.lastname, events["3"].company) == ("Bo", "", "")
    assert [r.lead_id for r in A.recent_crm_events(A.crm_events(requests, pools), 3).orderBy("rank").collect()] == [
        "1", "2", "3"]

    message = A.alert_messages(requests.withColumn("action_type", F.array(F.lit("alert"))), pools).collect()
    assert [(m.header, m.fields, m.why, m.footer) for m in message] == [(
        ":fire: New HIGH priority lead — Oak (Ana Maria  Ruiz)",
        ["*Lead ID:*\n`1`", "*Score:*\n80/100", "*Assigned to:*\nown", "*Priority:*\nHigh"],
        "*Why:*\nwhy", "Lead routing engine · 2026-05-04 12:00 UTC")]


def test_recent_rows_come_newest_first(spark):
    rows = [(f"a{i}", str(i), "rep", "low", NOON + timedelta(hours=i % 3)) for i in range(5)]
    assignments = spark.createDataFrame(rows, "id string, lead_id string, rep string, priority string, assigned_at timestamp")
    got = A.recent_assignments(assignments, 3).orderBy("rank").collect()
    assert [(r.rank, r.id) for r in got] == [(1, "a2"), (2, "a1"), (3, "a4")]


# ---- decisions and counts --------------------------------------------------------------


def test_table_counts_are_the_rows_of_each_job(spark, data_dir):
    got = {r.table_name: r.rows for r in jobs.table_counts(spark, data_dir).collect()}
    made = {"raw_leads": jobs.ingest_crm_leads, "raw_transcripts": jobs.ingest_transcripts,
            "rejected_threads": jobs.rejected_email_threads, "lead_mart": jobs.build_lead_mart,
            "scoring_input": jobs.build_scoring_input}
    assert got == {name: job(spark, data_dir).count() for name, job in made.items()}
