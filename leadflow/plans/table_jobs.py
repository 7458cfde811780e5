"""Jobs that write their result to named tables and return the table written.

Each takes the :class:`TableStore` to write to; without one, it writes to a new store in
the run's own folder. Repeating a job on the same input leaves the same tables. The rows
written are reported in the log.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.operators import actions as A
from leadflow.operators import calls as C
from leadflow.operators import documents as D
from leadflow.operators import erasure as E
from leadflow.operators import history as H
from leadflow.operators import leads as LD
from leadflow.operators import outcomes as O
from leadflow.operators import retrieval as RT
from leadflow.operators import routing as RO
from leadflow.plans import jobs
from leadflow.session import apply_job_conf, run_folder, stored
from leadflow.sources.store import TableStore
from leadflow.sources.tables import Tables

LOG = logging.getLogger(__name__)


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, f"{run_folder(spark)}/tables")


def _replace(store: TableStore, rows: DataFrame, name: str) -> DataFrame:
    LOG.info("%s: %d rows written", name, store.replace(rows, name))
    return store.read(name)


def _upsert(store: TableStore, rows: DataFrame, name: str, key: str) -> DataFrame:
    LOG.info("%s: %d rows in the table", name, store.upsert(rows, name, key))
    return store.read(name)


def _report_by(rows: DataFrame, name: str, column: str) -> None:
    for value, n in rows.groupBy(column).count().orderBy(column).collect():  # a row for each kind of source
        LOG.info("%s: %d rows from %s", name, n, value)


# ---- leads and documents -------------------------------------------------------

def ingest_crm_leads(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``raw_leads`` with the latest export of each lead."""
    return _replace(_store(spark, store), jobs.ingest_crm_leads(spark, tables_dir), "raw_leads")


def ingest_transcripts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``raw_transcripts``, and ``rejected_threads`` with the files that can't be read and why."""
    store = _store(spark, store)
    _replace(store, jobs.rejected_email_threads(spark, tables_dir), "rejected_threads")
    written = _replace(store, jobs.ingest_transcripts(spark, tables_dir), "raw_transcripts")
    _report_by(written, "raw_transcripts", "source_type")
    return written


def build_lead_mart(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publishes the views ``stg_leads`` and ``enriched_leads`` and replaces ``lead_mart``."""
    store = _store(spark, store)
    store.publish_view(jobs.stage_leads(spark, tables_dir), "stg_leads")
    store.publish_view(jobs.enrich_leads(spark, tables_dir), "enriched_leads")
    return _replace(store, jobs.build_lead_mart(spark, tables_dir), "lead_mart")


def build_scoring_input(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``scoring_input``."""
    return _replace(_store(spark, store), jobs.build_scoring_input(spark, tables_dir), "scoring_input")


def add_lead_exports(store: TableStore, exports: DataFrame) -> DataFrame:
    """Brings ``lead_history`` up to date with further exports, in whatever order they arrive.

    Keeps all exports in ``lead_exports``, as a late one can split a version, and builds the
    versions of the leads concerned anew.
    """
    exports = stored(exports.dropDuplicates(["id", "exported_at"]))
    store.upsert(exports, "lead_exports", ["id", "exported_at"])
    concerned = store.read("lead_exports").join(exports.select("id").distinct(), "id", "left_semi")
    versions = stored(H.lead_versions(concerned.select(*exports.columns)))
    LOG.info("lead_history: %d rows in the table", store.upsert(versions, "lead_history", "id"))
    return store.read("lead_history")


def build_lead_history(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Adds all exports to ``lead_history``."""
    apply_job_conf(spark)
    return add_lead_exports(_store(spark, store), Tables(spark, tables_dir).crm_leads)


def train_win_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``win_probabilities``: each mart lead's chance to end as a won deal.

    Stores the fitted model in a fresh folder, which the table ``win_models`` names, and its
    quality on held-out leads in ``win_model_quality``. If all closed deals ended alike, that end is
    certain for every lead; without closed deals the chance is null.
    """
    apply_job_conf(spark)
    store = _store(spark, store)
    current = stored(LD.current_leads(Tables(spark, tables_dir).crm_leads))
    outcome = O.deal_outcome(F.col("deal_stage"))
    ends = current.select(F.col("id").alias("lead_id"), F.when(outcome != "open", outcome == "won").alias("won"))
    mart = LD.lead_mart(LD.enrich_leads(LD.stage_leads(current)))
    features = stored(O.win_features(mart.join(ends, "lead_id")))
    found = [r.won for r in features.where("won is not null").select("won").distinct().collect()]  # two at most
    if len(found) < 2:
        chance = F.lit(float(found[0]) if found else None).cast("double")
        return _replace(store, features.select("lead_id", "won", chance.alias("win_probability")), "win_probabilities")
    quality = O.win_model_quality(features)
    if quality is not None:
        LOG.info("win model on held-out leads: %s", _replace(store, quality, "win_model_quality").first())
    model, path = O.fit_win_model(features), f"{store.root}/models/win-{uuid.uuid4().hex}"
    model.save(path)
    _replace(store, spark.range(1).select(F.lit(path).alias("path")), "win_models")
    return _replace(store, O.win_probability(model, features).select("lead_id", "won", "win_probability"),
                    "win_probabilities")


def merge_duplicate_leads(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``merged_leads``, and ``merged_lead_ids``, which maps each old lead id to the one kept."""
    apply_job_conf(spark)
    store, t = _store(spark, store), Tables(spark, tables_dir)
    merged, ids = H.merge_duplicates(LD.current_leads(t.crm_leads), t.score_writes)
    _replace(store, ids, "merged_lead_ids")
    return _replace(store, merged, "merged_leads")


def reject_lead_exports(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``rejected_lead_exports``."""
    return _replace(_store(spark, store), jobs.reject_lead_exports(spark, tables_dir), "rejected_lead_exports")


def build_chunk_index(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                      rebuild: bool = False) -> DataFrame:
    """Upserts ``chunk_index`` by chunk id, or replaces it on ``rebuild``. No chunks, no write."""
    store = _store(spark, store)
    chunks = stored(jobs.build_chunk_index(spark, tables_dir))
    if chunks.isEmpty():
        return store.read("chunk_index") if store.exists("chunk_index") else chunks
    if rebuild:
        store.replace(chunks, "chunk_index")
    else:
        store.upsert(chunks, "chunk_index", "id")
    _report_by(chunks, "chunk_index", "source")
    return store.read("chunk_index")


def link_documents_to_leads(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``document_leads`` and upserts the linked documents' chunks, with their leads, in ``chunk_index``."""
    store = _store(spark, store)
    linked = stored(jobs.link_documents_to_leads(spark, tables_dir))
    chunks = RT.embed_chunks(D.transcript_chunks(linked.where("clue is not null")))
    store.upsert(stored(chunks.dropDuplicates(["id"])), "chunk_index", "id")
    _report_by(linked, "document_leads", "clue")
    return _replace(store, linked.select("filename", "lead_id", "clue"), "document_leads")


def erase_leads(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                requested: DataFrame | None = None) -> DataFrame:
    """Writes every input table anew without the rows of the ``requested`` leads (``lead_id`` as text).

    By default these are the disqualified ones. Rows that name no lead stay and are listed in
    ``unknown_<table>`` for review. Returns ``erasures``: each table's rows before, erased and unknown.
    The input files and earlier versions of the tables still hold the rows until you remove them.
    """
    apply_job_conf(spark)
    store, t = _store(spark, store), Tables(spark, tables_dir)
    requested = stored(E.disqualified_leads(t.crm_leads) if requested is None else requested)
    counts = []
    for name in E.ERASABLE_TABLES:
        marked = stored(E.mark_rows(getattr(t, name), name, requested))
        store.replace(marked.where("fate != 'erased'").drop("fate"), name)
        store.replace(marked.where("fate = 'unknown'").drop("fate"), f"unknown_{name}")
        counts.append(marked.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_before"),
                                 F.count_if(F.col("fate") == "erased").alias("erased"),
                                 F.count_if(F.col("fate") == "unknown").alias("unknown")))
    return _replace(store, reduce(DataFrame.unionByName, counts), "erasures")


def measure_call_talk(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``call_turns``, one row per turn, and returns how much each speaker of a call says."""
    apply_job_conf(spark)
    turns = C.call_turns(Tables(spark, tables_dir).call_transcripts)
    return C.talk_shares(_replace(_store(spark, store), turns, "call_turns")).select(
        "file_name", "speaker", "lead_id", "turns", "words", "longest_turn", "word_share")


# ---- scores ----------------------------------------------------------------------

def score_leads_batch(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upserts ``lead_scores`` by lead from the latest model replies."""
    return _upsert(_store(spark, store), jobs.score_leads_batch(spark, tables_dir), "lead_scores", "lead_id")


def upsert_lead_scores(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replays the write log into ``score_store``; a later write stays when an older log is replayed."""
    store = _store(spark, store)
    total = store.upsert(jobs.upsert_lead_scores(spark, tables_dir), "score_store", "lead_id",
                         ["write_seq"], keep_newer=True)
    LOG.info("score_store: %d rows in the table", total)
    return store.read("score_store")


# ---- routing ---------------------------------------------------------------------

def route_scored_leads(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Writes valid decisions, rejects and their counts; returns all decisions.

    ``routing_decisions`` has the valid ones, ``routing_counts`` one row with ``total``,
    ``valid`` and ``invalid``. ``routing_rejects`` has the raw reply and the error of the
    others. It is not created while there are none.
    """
    apply_job_conf(spark)
    store, t = _store(spark, store), Tables(spark, tables_dir)
    decided = stored(RO.route_scored_leads(t.score_writes, t.model_replies, with_time=True))
    decisions = decided.drop("decided_at", "reply_text")
    _replace(store, decisions.where("is_valid"), "routing_decisions")
    counts = _replace(store, RO.decision_counts(decisions), "routing_counts").first()
    if counts.invalid or store.exists("routing_rejects"):
        _replace(store, decided.where("not is_valid").select(
            "lead_id", F.col("reply_text").alias("raw"), F.col("error_kind").alias("error")), "routing_rejects")
    return decisions


def dispatch(store: TableStore, requests: DataFrame, pools: DataFrame, as_of: str = AS_OF,
             transport: A.Transport | None = None) -> DataFrame:
    """Carries out the actions of routing requests; returns one result for each.

    Upserts ``rep_assignments``, ``crm_events`` and ``alert_outbox``, and posts alerts if a ``transport`` is
    given. An action that fails gets the status ``error`` and leaves the others done.
    """
    requests = stored(requests)
    at = F.lit(as_of).cast("timestamp")
    timed = requests.select("*", at.alias("received_at"), F.concat(
        F.lit("route_"), "lead_id", F.lit("_"), F.unix_seconds(at).cast("string")).alias("request_id"))
    actions: dict[str, Callable[[], object]] = {
        "assign": lambda: _upsert(store, A.assign_reps(timed, pools), "rep_assignments", "id"),
        "update_crm": lambda: _write_events(store, A.crm_events(timed, pools)),
        "alert": lambda: _record_alerts(store, A.alert_messages(timed, pools), transport),
    }
    failed = []
    for name, action in actions.items():
        try:
            action()
        except Exception:
            LOG.exception("action %s failed", name)
            failed.append(name)
    results = A.dispatch_decisions(requests, pools, as_of)
    not_done = F.col("action").isin(failed) & (F.col("status") == "ok")
    return _replace(store, results.withColumn("status", F.when(not_done, "error").otherwise(F.col("status"))),
                    "dispatch_results")


def dispatch_routing_decisions(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                               as_of: str = AS_OF, transport: A.Transport | None = None) -> DataFrame:
    """Carries out the actions of every valid decision, as :func:`dispatch` does."""
    return dispatch(_store(spark, store), jobs.dispatch_requests(spark, tables_dir), Tables(spark, tables_dir).rep_pools,
                    as_of, transport)


def deliver_routing_alerts(spark: SparkSession, tables_dir: str, transport: A.Transport,
                           store: TableStore | None = None, as_of: str = AS_OF) -> DataFrame:
    """Posts the alert of each routed lead until it is accepted, once for each call; returns the outbox.

    A lead has one alert, whenever it was routed.
    """
    store, pools = _store(spark, store), Tables(spark, tables_dir).rep_pools
    requests = jobs.dispatch_requests(spark, tables_dir).withColumns(
        {"request_id": F.col("lead_id"), "received_at": F.lit(as_of).cast("timestamp")})
    return _record_alerts(store, A.alert_messages(requests, pools), transport)


# ---- webhook actions ---------------------------------------------------------------

def _write_events(store: TableStore, events: DataFrame) -> DataFrame:
    """Upserts ``crm_events``, which keeps payloads as JSON text; returns them as structs again."""
    written = _upsert(store, events.withColumn("payload", F.to_json("payload")), "crm_events", "event_id")
    return written.withColumn("payload", F.from_json("payload", events.schema["payload"].dataType))


def _record_alerts(store: TableStore, messages: DataFrame, transport: A.Transport | None) -> DataFrame:
    alerts = A.alert_outbox(messages)
    if transport is None:
        return _upsert(store, alerts, "alert_outbox", "alert_id")
    A.deliver_alerts(alerts, store, transport)
    return store.read("alert_outbox")


def assign_reps(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upserts ``rep_assignments`` by id."""
    return _upsert(_store(spark, store), jobs.assign_reps(spark, tables_dir), "rep_assignments", "id")


def crm_stage_events(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upserts ``crm_events`` by event id."""
    return _write_events(_store(spark, store), jobs.crm_stage_events(spark, tables_dir))


def alert_outbox(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                 transport: A.Transport | None = None) -> DataFrame:
    """Adds every alert to ``alert_outbox``; with a ``transport``, posts those that it has not accepted yet."""
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    messages = A.alert_messages(jobs.accepted_webhook_requests(t), t.rep_pools)
    return _record_alerts(_store(spark, store), messages, transport)


def run_single_actions(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Handles requests to flows with one fixed action, in the tables of that action."""
    apply_job_conf(spark)
    store, t = _store(spark, store), Tables(spark, tables_dir)
    requests = stored(A.flow_requests(jobs.accepted_webhook_requests(t)))
    _upsert(store, A.assign_reps(requests, t.rep_pools), "rep_assignments", "id")
    _write_events(store, A.crm_events(requests, t.rep_pools))
    _record_alerts(store, A.alert_messages(requests, t.rep_pools), None)
    return A.flow_results(requests, t.rep_pools)


def webhook_rejects(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replaces ``webhook_rejects``."""
    return _replace(_store(spark, store), jobs.webhook_rejects(spark, tables_dir), "webhook_rejects")


# ---- incremental index ---------------------------------------------------------------

def reindex_changed(store: TableStore, docs: DataFrame, leads: DataFrame, since=None) -> int:
    """Chunks what changed after ``since`` and upserts ``chunk_index``; all of it without ``since``.

    ``docs`` needs ``modified_at``; ``leads`` are current leads with ``exported_at``. Chunks
    of a text that got shorter keep their old tail until the index is rebuilt.
    """
    if since is None:
        return store.replace(jobs.embedded_chunks(docs, LD.lead_notes_text(leads)), "chunk_index")
    changed = jobs.embedded_chunks(docs.where(F.col("modified_at") > since),
                                   LD.lead_notes_text(leads.where(F.col("exported_at") > since)))
    return store.upsert(stored(changed), "chunk_index", "id")


def reindex_changed_documents(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Indexes what is older than the median file, then only what changed after it."""
    apply_job_conf(spark)
    store, t = _store(spark, store), Tables(spark, tables_dir)
    stamps = t.call_transcripts.select("file_name", "modified_at").unionByName(
        t.email_threads.select("file_name", "modified_at")).groupBy(F.col("file_name").alias("filename")).agg(
        F.max("modified_at").alias("modified_at"))
    docs = jobs.documents(t).join(stamps, "filename")
    cut = stamps.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    older = F.lit(cut).cast("timestamp")
    reindex_changed(store, docs.where(F.col("modified_at") <= older),
                    LD.current_leads(t.crm_leads.where(F.col("exported_at") <= older)))
    if cut is not None:
        reindex_changed(store, docs, LD.current_leads(t.crm_leads), cut)
    return store.read("chunk_index")
