"""Reports, listings and prompts against values worked out by hand from made-up rows."""

import statistics
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators import actions as A
from leadflow.operators import documents as D
from leadflow.operators import history as H
from leadflow.operators import leads as LD
from leadflow.operators import models as M
from leadflow.operators import outcomes as O
from leadflow.operators import reports as RP
from leadflow.operators import retrieval as RT
from leadflow.plans import jobs
from leadflow.schemas import CRM_LEADS
from leadflow.sources.files import read_leads_csv_checked
from leadflow.sources.store import TableStore


def _leads(spark, *rows):
    names = [f.name for f in CRM_LEADS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CRM_LEADS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stage_funnel(spark):
    leads = _leads(spark, {"id": 1, "deal_stage": " Demo ", "last_activity_days": 3, "has_budget": "TRUE", "in_buying_stage": "true", "num_demo_requests": 2},
                   {"id": 2, "deal_stage": "demo", "last_activity_days": 7, "has_budget": "yes"}, {"id": 3, "last_activity_days": None})
    assert _rows(RP.stage_funnel(leads)) == [("demo", "hot", 2, 1, 1, 2), ("unknown", "cold", 1, 0, 0, 0)]


def test_lead_notes_text(spark):
    leads = _leads(spark, {"id": 1, "notes": "a" * 20}, {"id": 2, "notes": "a" * 10, "description": "b" * 11},
                   {"id": 3, "description": " " * 30 + "x "}, {"id": 4})
    assert _rows(LD.lead_notes_text(leads)) == [("2", "a" * 10 + " " + "b" * 11), ("3", "x")]


def test_rep_workload(spark):
    at = [datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [("r1", "high", "7", 80, at[1]), ("r1", "high", "7", 60, at[0]), ("r1", None, "8", None, at[2])]
    got = A.rep_workload(spark.createDataFrame(rows, "rep string, priority string, lead_id string, score int, assigned_at timestamp"))
    assert _rows(got) == [("r1", "high", 2, 1, 70.0, at[0], at[1]), ("r1", None, 1, 1, None, at[2], at[2])]


def test_leads_by_signal_and_previews(spark):
    hits = spark.createDataFrame([(1, 1, "c1", "", "note"), (1, 2, "c2", "5", "note"), (1, 3, "c3", "6", "call"), (1, 4, "c4", "5", "call")],
                                 "query_id int, rank int, chunk_id string, lead_id string, source string")
    index = spark.createDataFrame([(f"c{i}", str(i) * 250) for i in range(1, 5)], "id string, text string")
    assert _rows(RT.leads_by_signal(hits, index)) == [(1, 1, "5", "note", "2" * 200), (1, 2, "6", "call", "3" * 200)]
    docs = spark.createDataFrame([(1, "f", "s", 120, "é" * 120), (2, "g", "s", 0, "")], "lead_id long, filename string, source_type string, char_count long, raw_content string")
    assert [r.content_preview for r in D.preview_transcripts(docs).orderBy("lead_id").collect()] == ["é" * 100 + "...", "..."]


def test_prompts_hold_what_is_known(spark):
    leads = LD.scoring_input(_leads(spark, {"id": 7, "company": "Acme", "employee_count": 50, "notes": "Call back", "exported_at": datetime(2026, 1, 1)}))
    context = spark.createDataFrame([("7", "  [1] we have budget")], "lead_id string, context string")
    row = M.scoring_prompts(leads, context).first()
    lines = row.crm_block.split("\n")
    assert len(lines) == 9 and lines[1] == "  Company: Acme" and lines[3] == "  Company size: 50" and lines[8] == "  Notes: Call back"
    assert row.crm_block in row.prompt and row.context in row.prompt
    asked = M.analyst_prompts(spark.createDataFrame([("7", "Acme", 50, "wants {demo}")], "lead_id string, company_name string, score int, rep_notes string"), context)
    seen = M.summarize_leads(asked, lambda: lambda prompts: [p.upper() for p in prompts]).first()
    assert seen.error is None and "ACME" in seen.summary and "WE HAVE BUDGET" in seen.summary and "{" not in seen.summary


def test_answers_are_kept_by_model_and_prompt(spark, tmp_path):
    """A made-up model that fails at each prompt the first time, and always at the word 'never'."""
    store, log = TableStore(spark, str(tmp_path / "tables")), tmp_path / "calls"
    log.mkdir()

    def model():
        def ask(prompts):
            out = []
            for p in prompts:
                n = len(list(log.glob(f"{p}-*")))
                (log / f"{p}-{n}").touch()
                out.append(f" {p}! " if n and p != "never" else None)
            return out
        return ask

    def run(name, *prompts):
        asked = spark.createDataFrame(list(enumerate(prompts)), "lead_id string, prompt string")
        return _rows(M.call_for_new_prompts(asked, model, store, name).select("lead_id", "reply", "calls"))

    assert run("m", "a", "never", "b") == [("0", "a!", 2), ("1", None, 3), ("2", "b!", 2)]
    assert run("m", "c", "never", "a") == [("0", "c!", 2), ("1", None, 3), ("2", "a!", 0)]
    assert run("other", "a") == [("0", "a!", 1)]


def test_custom_handlers_and_single_action_flows(spark):
    requests = spark.createDataFrame(
        [("r1", "5", "lead.routed", 90, ["alert", "fax"], "high", None), ("r2", "6", "lead.scored", 69, [], "low", "kim"), ("r3", "7", "lead.lost", 1, ["alert"], None, None),
         ("r4", "8", "lead.updated", 81, ["x"], None, "")],
        "request_id string, lead_id string, event string, score int, action_type array<string>, priority string, rep string")
    requests = requests.withColumn("received_at", F.timestamp_seconds(F.lit(100)))
    done = A.custom_dispatch(requests, {"alert": lambda r: r.select("request_id", F.lit("rung").alias("status"))})
    assert _rows(done) == [("r1", "alert", "rung"), ("r1", "fax", "error"), ("r3", "alert", "rung"), ("r4", "x", "error")]
    pools = spark.createDataFrame([("high", "ann", 0), ("low", "bob", 0)], "priority string, rep string, slot int")
    assert _rows(A.flow_results(A.flow_requests(requests), pools)) == [
        ("r1", "5", "assign", "ok", "ann", None, "asgn_5_100"), ("r2", "6", "alert", "skipped", "kim", None, None),
        ("r4", "8", "update_crm", "ok", "", "SQL — Sales Qualified Lead", "crm_8_100")]


def test_reply_error_breakdown(spark, tmp_path):
    replies = [(1, "1", "score", "m", 10, '{"score": 5}'), (1, "1", "score", "m", 10, '{"score": 5}'), (2, "1", "score", "m", 30, '{"score": 6}'),
               (3, "1", "score", "m", 5, "[1]"), (4, "1", "score", "m", 5, "hm"), (5, "1", "route", "m", 5, None), (6, "1", "route", "m", 5, "low nurture sdr"),
               (7, "1", "route", "m", 5, "hm"), (8, "1", "score", "m", 5, "{oops}"), (9, "1", "score", "m", 5, '{"score": "x"}')]
    df = spark.createDataFrame(replies, "reply_id long, lead_id string, task string, model string, latency_ms int, reply_text string")
    df.withColumns({"requested_at": F.current_timestamp(), "error": F.lit(None).cast("string")}).write.parquet(str(tmp_path / "model_replies.parquet"))
    spark.createDataFrame([(1, "1", "A", 50)], "write_seq long, lead_id string, company_name string, final_score int").write.parquet(str(tmp_path / "score_writes.parquet"))
    got = {(r.task, r.outcome): (r.replies, r.mean_latency_ms) for r in jobs.reply_error_breakdown(spark, str(tmp_path)).collect()}
    assert got == {("score", "ok"): (2, 20.0), **{(t, o): (1, 5.0) for t, o in (
        ("score", "not_object"), ("score", "no_json"), ("score", "bad_json"), ("score", "invalid_score"),
        ("route", "call_failed"), ("route", "recovered"), ("route", "no_decision"))}}


def test_stage_durations(spark):
    day = lambda m, d: datetime(2026, m, d)
    stages = [(1, "Demo", day(1, 1)), (1, " demo", day(1, 3)), (1, "Won", day(1, 11)), (1, "demo", day(12, 31)), (1, "demo", day(12, 31)),
              (2, "demo", day(1, 1)), (2, "won", day(1, 2)), (3, None, day(12, 30)), (4, "demo", day(1, 1)), (4, "won", day(1, 5))]
    got = {r[:2]: r[2:] for r in map(tuple, H.stage_durations(_leads(spark, *[{"id": i, "deal_stage": s, "exported_at": at} for i, s, at in stages])).collect())}
    assert got == {("demo", "won"): (3, 3, 5.0, 4.0), ("won", "demo"): (1, 1, 354.0, 354.0), ("demo", None): (1, 1, 1.0, 1.0),
                   ("won", None): (2, 2, 362.5, 362.5), ("unknown", None): (1, 1, 2.0, 2.0)}


def test_merged_duplicates(spark):
    at = lambda d: datetime(2026, 1, d)
    leads = _leads(spark, {"id": 1, "email": "A@x.org", "phone": " ", "last_activity_days": 9, "notes": "old", "exported_at": at(1)},
                   {"id": 2, "email": "a@x.org ", "phone": "22", "last_activity_days": 3, "notes": "", "exported_at": at(1)},
                   {"id": 3, "email": "a@x.org", "phone": "33", "country": "FR", "notes": "new", "exported_at": at(2)}, {"id": 4, "notes": " ", "exported_at": at(1)})
    writes = spark.createDataFrame([("1", 5, 50, at(5)), ("3", 7, 70, at(7)), ("3", 6, 60, at(6)), ("9", 9, 90, at(9))], "lead_id string, write_seq long, final_score int, scored_at timestamp")
    merged, ids = H.merge_duplicates(leads, writes)
    got = {r.lead_id: r for r in merged.collect()}
    assert set(got) == {2, 4} and _rows(ids) == [(1, 2), (2, 2), (3, 2), (4, 4)]
    assert (got[2].email, got[2].phone, got[2].notes, got[2].country, got[2].merged_ids) == ("a@x.org ", "22", "new", "FR", [1, 2, 3])
    assert (got[2].final_score, got[2].scored_at, got[4].final_score, got[4].notes) == (70, at(7), None, None)


def test_compared_models(spark):
    scores = {"m1": [10, 70, 80, 80, 95], "m2": [20, 60, 75, 90, 90]}
    rows = [(10 * i + len(m), str(i), "score", m, f'{{"score": {s}}}') for m, all_ in scores.items() for i, s in enumerate(all_)]
    rows += [(900, "0", "score", "m2", "broken"), (901, "77", "score", "m1", '{"score": 1}'), (902, "0", "score", "m3", "[]")]
    rows = [(100 * (m == "m2") + i, *rest[:2], m, text) for i, *rest, m, text in rows]
    replies = spark.createDataFrame(rows, "reply_id long, lead_id string, task string, model string, reply_text string").withColumn("requested_at", F.timestamp_seconds("reply_id"))
    (r,) = O.compare_score_models(replies).collect()
    ranks = [[1, 2, 3.5, 3.5, 5], [1, 2, 3, 4.5, 4.5]]
    assert tuple(r)[:3] == ("m1", "m2", 5) and abs(r.rank_correlation - statistics.correlation(*ranks)) < 1e-12
    assert (r.mean_change, r.mean_abs_change, r.hot_both, r.hot_only_a, r.hot_only_b) == (0.0, 8.0, 3, 1, 0)


def test_rejected_exports_and_csv_lines(spark, tmp_path):
    at = datetime(2026, 1, 1)
    leads = _leads(spark, {"id": 1, "has_budget": " TRUE ", "in_buying_stage": "", "created_date": "2026-02-28", "last_activity_date": "13/5/2026", "exported_at": at},
                   *[{"id": 2, "has_budget": "yes", "created_date": "2026-02-30", "last_activity_date": "soon", "exported_at": at}] * 2,
                   {"id": 3, "created_date": " 2026-02-28", "exported_at": at}, {"id": 4, "created_date": "2026-2-28", "exported_at": at})
    assert _rows(LD.unreadable_exports(leads)) == [
        (2, at, ["last_activity_date", "has_budget", "created_date"], ["soon", "yes", "2026-02-30"]),
        (3, at, ["created_date"], [" 2026-02-28"]), (4, at, ["created_date"], ["2026-2-28"])]
    file = tmp_path / "leads.csv"
    file.write_text('id,name,employee_count\n1,"Ann, ""A""",50\n2,Bob,many\nx3,Cy,7\n')
    rows, rejects = read_leads_csv_checked(spark, str(file), T.StructType.fromDDL("id long, name string, employee_count int"))
    assert _rows(rows) == [(1, 'Ann, "A"', 50)] and _rows(rejects) == [("2,Bob,many",), ("x3,Cy,7",)]
