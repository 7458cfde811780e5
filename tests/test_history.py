"""Lead versions, duplicates, timeline, follow-ups and outcomes. All small rows are made up."""

import math
import os
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from leadflow.operators import history as H
from leadflow.operators import outcomes as O
from leadflow.operators.documents import parse_threads
from leadflow.plans import jobs, table_jobs
from leadflow.schemas import CRM_LEADS, TABLES
from leadflow.sources.store import TableStore

START = datetime(2026, 3, 1, 22)


def at(hours):
    return START + timedelta(hours=hours)


def exports(spark, rows):
    """CRM exports from (id, hour, {column: value}) rows."""
    names = [f.name for f in CRM_LEADS]
    return spark.createDataFrame([tuple(({"id": i, "exported_at": at(h)} | values).get(n) for n in names)
                                  for i, h, values in rows], CRM_LEADS)


def brute_versions(rows):
    """(id, version, valid_from, valid_to, changed columns) by walking through each lead's exports."""
    state = [f.name for f in CRM_LEADS if f.name not in ("id", "exported_at")]
    out = []
    for lead, group in groupby(sorted(rows, key=lambda r: (r["id"], r["exported_at"])), lambda r: r["id"]):
        versions, before = [], None
        for row in group:
            changed = [c for c in state if before is not None and row[c] != before[c]]
            if before is None or changed:
                versions.append((row["exported_at"], changed))
            before = row
        for n, (start, changed) in enumerate(versions):
            out.append((lead, n + 1, start, versions[n + 1][0] if n + 1 < len(versions) else None, changed))
    return out


def version_rows(df):
    return sorted(((r.id, r.version, r.valid_from, r.valid_to, r.changed_columns) for r in df.collect()),
                  key=lambda r: r[:2])


def test_versions_match_a_walk_through_the_exports(spark, data_dir):
    crm = jobs.Tables(spark, data_dir).crm_leads
    assert version_rows(H.lead_versions(crm)) == brute_versions([r.asDict() for r in crm.collect()])


def test_late_exports_split_versions(spark, tmp_path):
    rows = [(1, 0, {"name": "Ida"}), (1, 0, {"name": "Ida"}), (1, 20, {"name": "Ida"}), (1, 40, {"name": "ida"}),
            (2, 5, {}), (2, 6, {"phone": ""}), (2, 7, {})]
    late = [(1, 10, {"name": None}), (3, 1, {"name": "new"})]
    store = TableStore(spark, str(tmp_path / "tables"))
    table_jobs.add_lead_exports(store, exports(spark, rows))
    history = table_jobs.add_lead_exports(store, exports(spark, late))
    assert version_rows(history) == version_rows(H.lead_versions(exports(spark, rows + late)))
    ida = [(v, start, changed) for i, v, start, _, changed in version_rows(history) if i == 1]
    assert ida == [(1, at(0), []), (2, at(10), ["name"]), (3, at(20), ["name"]), (4, at(40), ["name"])]


def test_duplicates_are_linked_through_others(spark):
    rows = [(1, {"email": "a@x.example", "name": "Ann  Lee", "company": "Oak"}),
            (2, {"email": " A@X.example ", "last_activity_days": 9}),
            (3, {"email": "b@x.example", "name": "ann lee ", "company": "OAK", "last_activity_days": 9}),
            (4, {"name": "Ann Lee"}), (5, {"name": "Ann Lee"}), (6, {"email": " "}), (7, {"email": ""}),
            (8, {"email": "c@x.example"}), (9, {"email": "C@x.example"})]
    got = H.duplicate_leads(exports(spark, [(i, 0, values) for i, values in rows]))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 3, False), (2, 1, 3, True), (3, 1, 3, False), (8, 8, 2, True), (9, 8, 2, False)]


def test_next_event_matches_a_search_through_all(spark):
    rng = random.Random(5)
    given = [(rng.choice("ab"), rng.choice("xyz"), at(rng.randrange(150))) for _ in range(60)]
    happened = [(rng.choice("ab"), at(rng.randrange(150))) for _ in range(25)]
    assignments = spark.createDataFrame(given, "lead_id string, rep string, assigned_at timestamp")
    events = spark.createDataFrame(happened, "lead_id string, created_at timestamp")
    want = [(rep, t, min((e for other, e in happened if other == lead and e > t), default=None))
            for lead, rep, t in given]
    got = O.with_next_event(assignments, events)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)

    for row in O.rep_response_sla(assignments, events).collect():
        hours = sorted((e - t).total_seconds() / 3600 for rep, t, e in want if rep == row.rep and e)
        n = len(hours)
        assert (row.assignments, row.followed_up) == (sum(rep == row.rep for rep, *_ in want), n)
        assert row.within_48h == sum(h <= 48 for h in hours)
        assert row.mean_hours == pytest.approx(sum(hours) / n)
        assert row.median_hours == pytest.approx((hours[(n - 1) // 2] + hours[n // 2]) / 2)


def test_deals_close_with_the_last_unbroken_run(spark):
    stages = {1: ["Closed Won", "open", " closed won ", "CLOSED WON"], 2: ["Closed Lost", "Closed Won"],
              3: ["Closed Won", None], 4: ["closed lost", "closed lost"]}
    rows = [(i, h, {"deal_stage": s}) for i, all_ in stages.items() for h, s in enumerate(all_)]
    got = {tuple(r) for r in O.closed_deals(exports(spark, rows)).collect()}
    assert got == {("1", "won", at(2)), ("2", "won", at(1)), ("4", "lost", at(0))}


def test_outcomes_use_the_last_readable_score_before_the_close(spark):
    crm = exports(spark, [(1, 10, {"deal_stage": "closed won"}), (2, 10, {"deal_stage": "closed lost"})])
    replies = spark.createDataFrame([
        (n, lead, "score", "m", at(hour), 1, text, None) for n, (lead, hour, text) in enumerate([
            ("1", 1, '{"score": 20}'), ("1", 2, '{"score": 80}'), ("1", 3, "no answer"), ("1", 10, '{"score": 1}'),
            ("2", 1, '{"score": 90}'), ("2", 12, '{"score": 5}')])], TABLES["model_replies"])
    assert [tuple(r) for r in O.score_outcomes(crm, replies).collect()] == [("m", "Hot", 2, 1, 0.5, 85.0)]


def test_reasons_to_score_again(spark):
    crm = exports(spark, [(i, 0, {}) for i in range(1, 8)] + [(4, 9, {"notes": "new"}), (5, 9, {})])
    replies = spark.createDataFrame([
        (n, str(lead), "score", "m", at(5), 1, text, None) for n, (lead, text) in enumerate([
            (2, None), (3, "[1]"), (4, '{"score": 1}'), (5, '{"score": 1}'), (6, '{"score": 1}'),
            (7, '{"score": 1}')])], TABLES["model_replies"])
    calls = spark.createDataFrame([("lead_6.txt", "", at(6)), ("lead_7.txt", "", at(5)), ("lead_7.md", "", at(8))],
                                  TABLES["call_transcripts"])
    threads = parse_threads(spark.createDataFrame([("t.json", "{", at(9))], TABLES["email_threads"]))
    got = {r.lead_id: r.reason for r in H.leads_to_rescore(crm, replies, calls, threads).collect()}
    assert got == {"1": "never_scored", "2": "call_failed", "3": "unreadable", "4": "lead_changed",
                   "6": "new_documents"}


def test_timeline_numbers_every_event_in_order(spark, data_dir):
    rows = jobs.lead_timeline(spark, data_dir).collect()
    by_lead = {}
    for r in rows:
        by_lead.setdefault(r.lead_id, []).append(r)
    for events in by_lead.values():
        events.sort(key=lambda r: (r.happened_at, r.kind, r.ref.encode()))
        assert [r.event_i for r in events] == list(range(1, len(events) + 1))
    kinds = {k: sum(r.kind == k for r in rows) for k in ("score", "assignment", "crm_update", "alert")}
    assert kinds == {
        "score": jobs.Tables(spark, data_dir).score_writes.count(),
        "assignment": jobs.assign_reps(spark, data_dir).count(),
        "crm_update": jobs.crm_stage_events(spark, data_dir).count(),
        "alert": jobs.gate_alerts(spark, data_dir).where("status = 'sent'").count()}
    messages = jobs.clean_email_html(spark, data_dir).join(
        jobs.flatten_email_threads(spark, data_dir).where("lead_id != 0"), "file_name")
    assert sum(r.kind == "email" for r in rows) == messages.count()


def test_message_times_fall_back_to_the_file(spark):
    raw = ('{"messages": [{"internalDate": "1767225600000"}, {"internalDate": "soon"}, {}],'
           ' "_crm_enrichment": {"lead_id": 4}}')
    threads = spark.createDataFrame([("t.json", raw, at(1))], TABLES["email_threads"])
    got = H.thread_messages(parse_threads(threads)).orderBy("msg_i").collect()
    assert [(r.lead_id, r.sender, r.sent_at) for r in got] == [
        (4, "unknown", datetime(2026, 1, 1)), (4, "unknown", at(1)), (4, "unknown", at(1))]


def test_win_model_tells_wins_from_losses(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    rows = table_jobs.train_win_model(spark, data_dir, store).collect()
    assert all(0 <= r.win_probability <= 1 for r in rows)
    assert len(rows) == jobs.build_lead_mart(spark, data_dir).count()
    won, lost = ([r.win_probability for r in rows if r.won is w] for w in (True, False))
    assert sum(won) / len(won) > sum(lost) / len(lost)
    share = len(won) / (len(won) + len(lost))
    loss = -sum(map(math.log, won)) - sum(math.log(1 - p) for p in lost)
    assert loss <= -len(won) * math.log(share) - len(lost) * math.log(1 - share)
    assert store.read("win_model_quality").first().leads > 0
    path = store.read("win_models").first().path
    assert O.PipelineModel.load(path).stages


@pytest.mark.parametrize("stages, chance", [(["closed won", "open"], 1.0), (["Closed Lost", None], 0.0), ([None], None)])
def test_win_model_without_both_outcomes(spark, tmp_path, stages, chance):
    rows = [(i, 0, {"deal_stage": s, "last_activity_days": 1}) for i, s in enumerate(stages)]
    exports(spark, rows).write.parquet(os.path.join(tmp_path, "crm_leads.parquet"))
    got = table_jobs.train_win_model(spark, str(tmp_path), TableStore(spark, str(tmp_path / "tables")))
    assert [r.win_probability for r in got.select(F.col("win_probability")).collect()] == [chance] * len(stages)
