"""Streaming jobs give the batch result, also when restarted on their checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators import actions as A
from leadflow.plans import jobs
from leadflow.sources.store import TableStore
from leadflow.sources.tables import Tables, read_table
from leadflow.streaming import jobs as S


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


RESULT = ["request_id", "received_at", "event", "lead_id", "dispatch_status", "results"]


def _dispatch(spark, tables, store, ckpt):
    S.start_webhook_dispatch(spark, tables, store, ckpt, read_table(spark, tables, "rep_pools"),
                             S.WEBHOOK_SECRET, "400 days").awaitTermination()


def test_webhook_stream_equals_batch_and_survives_restart(spark, data_dir, tmp_path):
    store, ckpt = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "ckpt")
    _dispatch(spark, data_dir, store, ckpt)
    first = S.dispatched(store, "webhook_results")
    assert _sorted(first, RESULT) == _sorted(jobs.webhook_dispatch_batch(spark, data_dir), RESULT)
    # A restart on the same checkpoint finds nothing new and changes nothing.
    versions = store.versions("webhook_results")
    _dispatch(spark, data_dir, store, ckpt)
    assert store.versions("webhook_results") == versions


def test_webhook_stream_takes_late_repeated_and_replayed_events(spark, tmp_path, monkeypatch):
    """Half of the log arrives in reverse, with later deliveries before earlier ones, and a batch fails midway."""
    data_dir, tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path / "tables"
    events = read_table(spark, data_dir, "webhook_events")
    part = F.pmod(F.hash("request_id", "received_at"), F.lit(3))
    read_table(spark, data_dir, "rep_pools").write.parquet(str(tables / "rep_pools.parquet"))
    later = events.withColumn("received_at", F.expr("received_at + interval 3 hours")).where(part == 0)
    parts = [later, events.where(part == 1).orderBy(F.desc("received_at")), events.where(part != 1), events.where(part == 2)]
    folder, everything = tables / "webhook_events.parquet", events.limit(0)
    store, ckpt = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "ckpt")
    for i, rows in enumerate(parts):
        rows.coalesce(1).write.mode("append").parquet(str(folder))
        everything = everything.unionAll(rows)
        if i == 1:
            whole = TableStore.append
            with monkeypatch.context() as broken:
                broken.setattr(TableStore, "append", lambda self, df, name, *a: 1 / 0 if name == "crm_events" else whole(self, df, name, *a))
                with pytest.raises(Exception):
                    _dispatch(spark, str(tables), store, ckpt)
        _dispatch(spark, str(tables), store, ckpt)
    t = Tables(spark, str(tables))
    accepted = A.accepted_requests(A.validate_requests(everything, S.WEBHOOK_SECRET))
    for name, batch in {
            "webhook_results": A.action_results(accepted), "rep_assignments": A.assign_reps(accepted, t.rep_pools),
            "crm_events": A.crm_events(accepted, t.rep_pools).withColumn("payload", F.to_json("payload")),
            "alert_outbox": A.alert_outbox(A.alert_messages(accepted, t.rep_pools)),
            "webhook_rejects": A.webhook_rejects(A.validate_requests(everything, S.WEBHOOK_SECRET))}.items():
        assert _sorted(S.dispatched(store, name), batch.columns) == _sorted(batch, batch.columns), name


def test_a_log_of_many_small_files_is_read_in_one_batch(spark, tmp_path):
    data_dir, tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path / "tables"
    read_table(spark, data_dir, "rep_pools").write.parquet(str(tables / "rep_pools.parquet"))
    read_table(spark, data_dir, "webhook_events").repartition(5).write.parquet(str(tables / "webhook_events.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    _dispatch(spark, str(tables), store, str(tmp_path / "ckpt"))
    assert len(store.files("webhook_results")) == 1
    assert _sorted(S.dispatched(store, "webhook_results"), RESULT) == _sorted(jobs.webhook_dispatch_batch(spark, data_dir), RESULT)


def test_requests_are_remembered_while_they_may_be_delivered_again(spark):
    rows = lambda *r: spark.createDataFrame(r, "request_id string, at string").select("request_id", F.to_timestamp("at").alias("received_at"))
    before = rows(("a", "2026-03-01"), ("b", "2026-03-09"), ("c", "2026-03-10"))
    arrived = rows(("a", "2026-03-09"), ("b", "2026-03-08"), ("c", "2026-03-10"), ("d", "2026-03-04"), ("e", "2026-03-02"))
    got = S.not_delivered_before(arrived, before, "7 days")
    assert sorted(r.request_id for r in got.collect()) == ["b", "d"]


def test_score_stream_equals_batch(spark, data_dir):
    streamed = S.score_reply_stream(spark, data_dir)
    batch = jobs.score_leads_batch(spark, data_dir)
    cols = ["lead_id", "llm_score", "final_score", "score_delta", "tier", "final_tier",
            "reasoning", F.to_json("rules_fired").alias("r")]
    assert _sorted(streamed, cols) == _sorted(batch, cols)


def test_score_stream_survives_a_failure_between_its_writes(spark, data_dir, tmp_path, monkeypatch):
    """A folder of part files, and a first attempt that dies before any score is stored."""
    tables = tmp_path / "tables"
    read_table(spark, data_dir, "model_replies").repartition(2).write.parquet(str(tables / "model_replies.parquet"))
    leads = S.LD.scoring_input(S.LD.current_leads(read_table(spark, data_dir, "crm_leads")), S.AS_OF)
    store, ckpt = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "ckpt")
    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "upsert", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception):
            S.start_score_stream(spark, str(tables), store, ckpt, leads).awaitTermination()
    S.start_score_stream(spark, str(tables), store, ckpt, leads).awaitTermination()
    cols = ["lead_id", "llm_score", "final_score", "tier"]
    assert _sorted(store.read("lead_scores"), cols) == _sorted(jobs.score_leads_batch(spark, data_dir), cols)


def test_a_reply_log_of_many_small_files_is_stored_once(spark, data_dir, tmp_path):
    tables = tmp_path / "tables"
    read_table(spark, data_dir, "model_replies").repartition(5).write.parquet(str(tables / "model_replies.parquet"))
    leads = S.LD.scoring_input(S.LD.current_leads(read_table(spark, data_dir, "crm_leads")), S.AS_OF)
    store = TableStore(spark, str(tmp_path / "store"))
    S.start_score_stream(spark, str(tables), store, str(tmp_path / "ckpt"), leads).awaitTermination()
    assert len(store.versions("score_replies")) == len(store.versions("lead_scores")) == 1


def test_a_long_reply_log_does_not_rewrite_the_stored_scores(spark, data_dir, tmp_path, monkeypatch):
    """The limit on a batch of webhooks would cut this log into five batches."""
    monkeypatch.setattr(S, "BATCH_BYTES", 1)
    tables = tmp_path / "tables"
    read_table(spark, data_dir, "model_replies").repartition(5).write.parquet(str(tables / "model_replies.parquet"))
    leads = S.LD.scoring_input(S.LD.current_leads(read_table(spark, data_dir, "crm_leads")), S.AS_OF)
    store = TableStore(spark, str(tmp_path / "store"))
    S.start_score_stream(spark, str(tables), store, str(tmp_path / "ckpt"), leads).awaitTermination()
    assert len(store.versions("score_replies")) == len(store.versions("lead_scores")) == 1
    assert _sorted(store.read("lead_scores"), ["lead_id", "final_score"]) == _sorted(
        jobs.score_leads_batch(spark, data_dir), ["lead_id", "final_score"])
