"""Turns of calls, waiting threads and documents linked to leads; all people and texts are made up for the tests."""

import json
from datetime import datetime

from leadflow.operators import calls as C
from leadflow.operators import documents as D
from leadflow.schemas import TABLES

NOON = datetime(2026, 5, 4, 12)


def test_call_turns_and_shares(spark):
    texts = {
        "lead_5_a.txt": "Call: about boats\n====\nLead: 5\n=====\r\n\nlost line\n**Kai**: one two\nthree\r\nLin : no: one\n : odd\n"
                        + "x" * 40 + ": far\nKai: four",
        "timed.txt": "Kai: not a turn\n[00:00:01] Kai: one\n[00:00:09] Lin: two words\nmore\n[0:1] Kai: no\n",
        "same.txt": "Kai: ...", "none.txt": "nothing said", "empty.txt": None, "notes.md": "Kai: hi",
    }
    calls = spark.createDataFrame([(n, t, NOON) for n, t in texts.items()], TABLES["call_transcripts"])
    turns = C.call_turns(calls)
    said = {(r.file_name, r.turn_i): (r.speaker, r.text, r.words) for r in turns.collect()}
    assert said == {
        ("lead_5_a.txt", 0): ("Kai", "one two\nthree", 3),
        ("lead_5_a.txt", 1): ("Lin", "no: one\n : odd\n" + "x" * 40 + ": far", 5),
        ("lead_5_a.txt", 2): ("Kai", "four", 1),
        ("timed.txt", 0): ("Kai", "one", 1), ("timed.txt", 1): ("Lin", "two words", 2), ("same.txt", 0): ("Kai", "...", 0)}
    shares = {(r.file_name, r.speaker): (r.lead_id, r.turns, r.words, r.longest_turn, r.word_share)
              for r in C.talk_shares(turns).collect()}
    assert shares == {("lead_5_a.txt", "Kai"): (5, 2, 4, 3, 4 / 9), ("lead_5_a.txt", "Lin"): (5, 1, 5, 5, 5 / 9),
                      ("timed.txt", "Kai"): (0, 1, 1, 1, 1 / 3), ("timed.txt", "Lin"): (0, 1, 2, 2, 2 / 3),
                      ("same.txt", "Kai"): (0, 1, 0, 0, None)}


def _thread(*messages, lead=0):
    return json.dumps({"_crm_enrichment": {"lead_id": lead}, "messages": [
        {"internalDate": str(at), "labelIds": labels, "payload": {"headers": [
            {"name": n, "value": v} for n, v in headers.items()]}} for at, labels, headers in messages]})


def test_threads_that_wait_for_an_answer(spark):
    threads = {
        "a": _thread((5000, ["SENT"], {}), (9000, ["INBOX"], {"From": "kai@a.example", "Subject": "Boats"}), lead=3),
        "b": _thread((9000, None, {"From": "old"}), (9000, None, {}), (1, ["SENT"], {})),
        "answered": _thread((5000, None, {}), (5000, ["SENT"], {})), "empty": _thread(), "bad": "{",
        "undated": _thread(("", ["sent"], {"Subject": ""})), "early": _thread((10, [], {}), lead=4),
    }
    parsed = D.parse_threads(spark.createDataFrame([(n, t, NOON) for n, t in threads.items()], TABLES["email_threads"]))
    assignments = spark.createDataFrame(
        [("3", "i1", NOON, "amber"), ("3", "i2", NOON, "birch"), ("3", "i9", datetime(2020, 1, 1), "cedar")],
        "lead_id string, id string, assigned_at timestamp, rep string")
    got = [(r.rank, r.file_name, r.lead_id, r.sender, r.subject, r.rep)
           for r in D.unanswered_threads(parsed, assignments).orderBy("rank").collect()]
    assert got == [(1, "early", 4, "unknown", None, None), (2, "a", 3, "kai@a.example", "Boats", "birch"),
                   (3, "b", 0, "unknown", None, None), (4, "undated", 0, "unknown", "", None)]


def test_documents_find_their_leads(spark):
    calls = {"lead_5_a.txt": "Lead: 6", "lead_9_a.txt": "a\n lead  ID : 006 \r\nLead: 5", "x.txt": "Lead: 5 or 6\nmy Lead: 5", "y.txt": None}
    both = {"From": "Kai <KAI@a.example>, lin@a.example"}
    threads = {"t_6.json": _thread(), "mail": _thread((1, None, both), (2, None, {"To": "other@a.example"})),
               "loaded": _thread((1, None, both), lead=6), "part": _thread((1, None, {"From": "xkai@a.example", "Cc": "kai@a.example"})),
               "two": _thread((1, None, both), (2, None, {"To": "bo@a.example"}))}
    calls = spark.createDataFrame([(n, t, NOON) for n, t in calls.items()], TABLES["call_transcripts"])
    parsed = D.parse_threads(spark.createDataFrame([(n, t, NOON) for n, t in threads.items()], TABLES["email_threads"]))
    leads = spark.createDataFrame([(5, " Kai@A.example "), (6, "bo@a.example"), (7, None), (8, "")], "id long, email string")
    found = D.link_documents(D.raw_transcripts(calls, parsed), parsed, leads)
    assert {r.filename: (r.lead_id, r.clue) for r in found.collect()} == {
        "lead_5_a.txt": (5, "loaded"), "lead_9_a.txt": (6, "header"), "x.txt": (None, None), "y.txt": (None, None),
        "t_6.json": (6, "file_name"), "mail": (5, "email"), "loaded": (6, "loaded"), "part": (None, None), "two": (None, None)}
