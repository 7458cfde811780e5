"""Jobs that write tables: right rows, repeatable, and failures that stay apart."""

import os
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from leadflow.operators import actions as A
from leadflow.plans import jobs, table_jobs
from leadflow.plans import models as model_jobs
from leadflow.sources.store import TableStore


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def _rows(df):
    columns = sorted(df.columns)
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})).collect())


WRITTEN = {
    "ingest_crm_leads": "raw_leads",
    "ingest_transcripts": "raw_transcripts",
    "build_lead_mart": "lead_mart",
    "build_scoring_input": "scoring_input",
    "build_chunk_index": "chunk_index",
    "score_leads_batch": "lead_scores",
    "upsert_lead_scores": "score_store",
    "assign_reps": "rep_assignments",
    "crm_stage_events": "crm_events",
    "alert_outbox": "alert_outbox",
    "webhook_rejects": "webhook_rejects",
}


@pytest.mark.parametrize("job", WRITTEN)
def test_job_writes_its_rows_and_can_be_repeated(spark, tables, store, job):
    expected = _rows(getattr(jobs, job)(spark, tables))
    assert expected
    for _ in range(2):
        assert _rows(getattr(table_jobs, job)(spark, tables, store)) == expected
        assert store.read(WRITTEN[job]).count() == len(expected)


def test_routing_writes_valid_decisions_and_rejects_apart(spark, tables, store):
    decisions = table_jobs.route_scored_leads(spark, tables, store)
    assert _rows(decisions) == _rows(jobs.route_scored_leads(spark, tables))
    valid, counts = store.read("routing_decisions"), store.read("routing_counts").first()
    assert valid.where("not is_valid").isEmpty()
    assert (counts.valid, counts.total) == (valid.count(), decisions.count())
    rejects = store.read("routing_rejects").count() if store.exists("routing_rejects") else 0
    assert counts.invalid == rejects == counts.total - counts.valid


def test_dispatch_writes_what_it_reports(spark, tables, store):
    results = table_jobs.dispatch_routing_decisions(spark, tables, store)
    assert _rows(results) == _rows(jobs.dispatch_routing_decisions(spark, tables))
    done = {r.action: r["count"] for r in results.where("status = 'ok'").groupBy("action").count().collect()}
    assert done["assign"] == store.read("rep_assignments").count()
    assert done["update_crm"] == store.read("crm_events").count()
    assert done["alert"] == store.read("alert_outbox").count()
    reported = results.where("action = 'assign'").select("record_id", "rep")
    assert _rows(reported) == _rows(store.read("rep_assignments").select(F.col("id").alias("record_id"), "rep"))


def test_a_failing_action_leaves_the_others_done(spark, tables, store, monkeypatch):
    monkeypatch.setattr(A, "crm_events", lambda *_: 1 / 0)
    results = table_jobs.dispatch_routing_decisions(spark, tables, store)
    statuses = {(r.action, r.status) for r in results.select("action", "status").distinct().collect()}
    assert ("update_crm", "error") in statuses and ("update_crm", "ok") not in statuses
    assert ("assign", "ok") in statuses and ("alert", "error") not in statuses
    assert store.exists("rep_assignments") and store.exists("alert_outbox") and not store.exists("crm_events")


def test_reindexing_changes_brings_every_text_up_to_date(spark, tables, store):
    index = table_jobs.reindex_changed_documents(spark, tables, store)
    full = jobs.build_chunk_index(spark, tables)
    assert len(store.versions("chunk_index")) == 2
    assert full.select("id", "text").exceptAll(index.select("id", "text")).isEmpty()


def test_replaying_an_older_log_keeps_newer_rows(spark, store):
    newer = spark.createDataFrame([("a", 5, "new"), ("b", 1, "only")], "id string, seq int, value string")
    older = spark.createDataFrame([("a", 3, "old"), ("c", 2, "added")], "id string, seq int, value string")
    store.upsert(newer, "t", "id", ["seq"], keep_newer=True)
    store.upsert(older, "t", "id", ["seq"], keep_newer=True)
    assert {tuple(r) for r in store.read("t").collect()} == {("a", 5, "new"), ("b", 1, "only"), ("c", 2, "added")}


def test_alerts_are_posted_with_a_timeout(monkeypatch):
    sent = []

    def urlopen(request, timeout):
        sent.append((request.full_url, request.data, request.get_header("Idempotency-key"), timeout))
        return nullcontext(SimpleNamespace(status=204))

    monkeypatch.setattr(A, "urlopen", urlopen)
    assert A.post_to("https://chat.example/hook")("alert_7", '{"blocks": []}')
    assert sent == [("https://chat.example/hook", b'{"blocks": []}', "alert_7", 5.0)]


def test_each_alert_is_posted_until_it_is_accepted(spark, store, tmp_path):
    """A made-up receiver that writes down what it gets: it refuses alert b twice and fails at c."""
    log = tmp_path / "posts"
    log.mkdir()

    def receiver(alert_id, payload):
        times = len(list(log.glob(f"{alert_id}-*")))
        (log / f"{alert_id}-{times}").write_text(payload)
        if alert_id == "alert_c":
            raise TimeoutError
        return alert_id != "alert_b" or times >= 2

    def alerts(*ids):
        return spark.createDataFrame([(f"alert_{i}", i, "mock", "ok", f"text {i}") for i in ids],
                                     "alert_id string, lead_id string, mode string, status string, payload string")

    def posts():
        return {i: len(list(log.glob(f"alert_{i}-*"))) for i in "abcd"}

    A.deliver_alerts(alerts("a", "b", "c"), store, receiver)
    assert posts() == {"a": 1, "b": 1, "c": 1, "d": 0}
    A.deliver_alerts(alerts("a", "b"), store, receiver)  # refused alerts are posted again, named or not
    A.deliver_alerts(alerts("a", "b", "c", "d"), store, receiver)
    assert posts() == {"a": 1, "b": 3, "c": 3, "d": 1}
    A.deliver_alerts(alerts("a", "b", "d"), store, receiver)
    outbox = {r.lead_id: (r.status, r.posts, r.accepted_run) for r in store.read("alert_outbox").collect()}
    assert outbox == {"a": ("ok", 1, 1), "b": ("ok", 3, 3), "c": ("error", 4, None), "d": ("ok", 1, 3)}


def test_end_to_end_run_records_the_actions_it_reports(spark, tables, store):
    results = model_jobs.run_pipeline(spark, tables, store)
    done = {r.action: r["count"] for r in results.where("status = 'ok'").groupBy("action").count().collect()}
    assert done["assign"] == store.read("rep_assignments").count() > 0
    assert done["update_crm"] == store.read("crm_events").count()
    assert done.get("alert", 0) == (store.read("alert_outbox").count() if store.exists("alert_outbox") else 0)
