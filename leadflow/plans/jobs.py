"""One function per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``{name}.parquet``. Every job reads
only the tables it needs. Most return a lazy plan; the retrieval jobs first store a chunk
index. The jobs of ``table_jobs`` write these results to named tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.operators import actions as A
from leadflow.operators import documents as D
from leadflow.operators import history as H
from leadflow.operators import leads as LD
from leadflow.operators import outcomes as O
from leadflow.operators import reports as RP
from leadflow.operators import retrieval as RT
from leadflow.operators import routing as RO
from leadflow.operators import scoring as SC
from leadflow.session import apply_job_conf, run_folder, stored
from leadflow.sources.tables import Tables

WEBHOOK_SECRET = "test-signing-secret-7c1e"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    apply_job_conf(spark)
    return Tables(spark, tables_dir)


def _current(t: Tables) -> DataFrame:
    return LD.current_leads(t.crm_leads)


def documents(t: Tables) -> DataFrame:
    return D.raw_transcripts(t.call_transcripts, D.parse_threads(t.email_threads))


def embedded_chunks(docs: DataFrame, notes: DataFrame) -> DataFrame:
    return RT.embed_chunks(D.transcript_chunks(docs).unionByName(D.note_chunks(notes)))


def corpus_chunks(t: Tables) -> DataFrame:
    notes = LD.lead_notes_text(_current(t))
    return D.transcript_chunks(documents(t)).unionByName(D.note_chunks(notes))


def chunk_index(t: Tables) -> DataFrame:
    return RT.embed_chunks(corpus_chunks(t))


def stored_index(t: Tables) -> DataFrame:
    """The chunk index written once to this run's folder, then read back.

    Searches read the index several times (terms, norms, metadata); reading a
    stored copy chunks and embeds each document once and cuts the lineage.
    """
    return stored(chunk_index(t))


def _scoring_input(t: Tables) -> DataFrame:
    return LD.scoring_input(_current(t), AS_OF)


def accepted_webhook_requests(t: Tables) -> DataFrame:
    return A.accepted_requests(A.validate_requests(t.webhook_events, WEBHOOK_SECRET))


def _decisions(t: Tables, with_time: bool = False) -> DataFrame:
    return RO.route_scored_leads(t.score_writes, t.model_replies, with_time=with_time)


# ---- leads -------------------------------------------------------------------

def ingest_crm_leads(spark, tables_dir):
    return _current(_t(spark, tables_dir))


def build_lead_mart(spark, tables_dir):
    return LD.build_mart(_t(spark, tables_dir).crm_leads, AS_OF)


def build_scoring_input(spark, tables_dir):
    return _scoring_input(_t(spark, tables_dir))


def stage_leads(spark, tables_dir):
    return LD.stage_leads(_current(_t(spark, tables_dir)), AS_OF)


def enrich_leads(spark, tables_dir):
    return LD.enrich_leads(LD.stage_leads(_current(_t(spark, tables_dir)), AS_OF))


def lead_temperature(spark, tables_dir):
    return LD.temperature_view(_current(_t(spark, tables_dir)))


def engagement_score(spark, tables_dir):
    return LD.engagement_view(_current(_t(spark, tables_dir)))


def company_tier(spark, tables_dir):
    return LD.company_tier_view(_current(_t(spark, tables_dir)))


def revenue_band(spark, tables_dir):
    return LD.revenue_band_view(_current(_t(spark, tables_dir)))


def icp_fit_leads(spark, tables_dir):
    return LD.icp_fit_leads(LD.build_mart(_t(spark, tables_dir).crm_leads, AS_OF))


def lead_notes_text(spark, tables_dir):
    return LD.lead_notes_text(_current(_t(spark, tables_dir)))


def lookup_leads(spark, tables_dir):
    t = _t(spark, tables_dir)
    return LD.lookup_leads(LD.build_mart(t.crm_leads, AS_OF), t.score_writes.select("lead_id"))


def stage_funnel(spark, tables_dir):
    return RP.stage_funnel(_current(_t(spark, tables_dir)))


def lead_stats(spark, tables_dir):
    return RP.lead_stats(_current(_t(spark, tables_dir)))


def lead_breakdown(spark, tables_dir):
    return RP.lead_breakdown(_current(_t(spark, tables_dir)))


def preview_leads(spark, tables_dir):
    return RP.preview_leads(_current(_t(spark, tables_dir)))


def recent_leads(spark, tables_dir):
    return RP.recent_leads(_current(_t(spark, tables_dir)))


def days_since_activity(spark, tables_dir):
    return LD.days_since_activity(_current(_t(spark, tables_dir)), AS_OF)


def sanitize_summaries(spark, tables_dir):
    return LD.sanitize_summaries(_current(_t(spark, tables_dir)))


def duplicate_leads(spark, tables_dir):
    return H.duplicate_leads(_current(_t(spark, tables_dir)))


def merge_duplicate_leads(spark, tables_dir):
    t = _t(spark, tables_dir)
    return H.merge_duplicates(_current(t), t.score_writes)[0]


def stage_durations(spark, tables_dir):
    return H.stage_durations(_t(spark, tables_dir).crm_leads)


def reject_lead_exports(spark, tables_dir):
    return LD.unreadable_exports(_t(spark, tables_dir).crm_leads)


def compare_score_models(spark, tables_dir):
    return O.compare_score_models(_t(spark, tables_dir).model_replies)


def leads_to_rescore(spark, tables_dir):
    t = _t(spark, tables_dir)
    return H.leads_to_rescore(t.crm_leads, t.model_replies, t.call_transcripts, D.parse_threads(t.email_threads))


def score_outcomes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return O.score_outcomes(t.crm_leads, t.model_replies)


def table_counts(spark, tables_dir):
    """Rows of each table that the ingest jobs write, with one pass over leads and one over files."""
    t = _t(spark, tables_dir)
    staged = LD.enrich_leads(LD.stage_leads(_current(t), AS_OF))
    leads = staged.agg(F.count("*").alias("all"), F.count_if(LD.is_live()).alias("live"))
    threads = D.parse_threads(t.email_threads).select(F.col("reason").isNull().alias("loaded"))
    files = threads.unionAll(D.loaded_files(t.call_transcripts).select(F.lit(True))).agg(
        F.count_if("loaded").alias("loaded"), F.count_if(~F.col("loaded")).alias("rejected"))

    def listed(counts: DataFrame, names: dict[str, str]) -> DataFrame:
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.col(c).alias("rows")) for name, c in names.items()])))

    return listed(leads, {"raw_leads": "all", "lead_mart": "live", "scoring_input": "all"}).unionByName(
        listed(files, {"raw_transcripts": "loaded", "rejected_threads": "rejected"}))


# ---- documents and chunks ----------------------------------------------------

def ingest_transcripts(spark, tables_dir):
    return documents(_t(spark, tables_dir))


def transcript_lead_ids(spark, tables_dir):
    return D.transcript_lead_ids(_t(spark, tables_dir).call_transcripts)


def clean_email_html(spark, tables_dir):
    return D.clean_email_html(D.parse_threads(_t(spark, tables_dir).email_threads))


def flatten_email_threads(spark, tables_dir):
    return D.flatten_threads(D.parse_threads(_t(spark, tables_dir).email_threads))


def rejected_email_threads(spark, tables_dir):
    return D.rejected_threads(D.parse_threads(_t(spark, tables_dir).email_threads))


def preview_transcripts(spark, tables_dir):
    return D.preview_transcripts(documents(_t(spark, tables_dir)))


def chunk_transcripts(spark, tables_dir):
    return D.transcript_chunks(documents(_t(spark, tables_dir)))


def chunk_lead_notes(spark, tables_dir):
    return D.note_chunks(LD.lead_notes_text(_current(_t(spark, tables_dir))))


def embed_chunks(spark, tables_dir):
    return chunk_index(_t(spark, tables_dir)).select("id", "embedding")


def build_chunk_index(spark, tables_dir):
    return chunk_index(_t(spark, tables_dir)).select("id", "text", "source", "lead_id", "chunk_i",
                                                 "embedding")


def source_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return D.source_counts(documents(t), corpus_chunks(t))


# ---- retrieval ---------------------------------------------------------------

def semantic_search(spark, tables_dir):
    t = _t(spark, tables_dir)
    return RT.semantic_search(stored_index(t), t.signal_queries, k=5)


def approx_semantic_search(spark, tables_dir):
    t = _t(spark, tables_dir)
    index, cells = stored_index(t), f"{run_folder(spark)}/cells"
    RT.write_cells(index, cells)
    return RT.approx_search(index, cells, t.signal_queries, k=5)


def search_by_lead(spark, tables_dir):
    t = _t(spark, tables_dir)
    hits = RT.search_by_lead(stored_index(t), RT.scoring_queries(_scoring_input(t)), k=5)
    return hits.select("lead_id", "rank", "chunk_id", "score")


def lead_buying_context(spark, tables_dir):
    t = _t(spark, tables_dir)
    return RT.lead_buying_context(stored_index(t), _scoring_input(t), k=5)


def leads_by_signal(spark, tables_dir):
    t = _t(spark, tables_dir)
    index = stored_index(t)
    hits = RT.semantic_search(index, t.signal_queries, k=5)
    return RT.leads_by_signal(hits, index, n=10)


def scoring_context(spark, tables_dir):
    t = _t(spark, tables_dir)
    return RT.scoring_context(stored_index(t), _scoring_input(t), k=5)


def analyst_context(spark, tables_dir):
    t = _t(spark, tables_dir)
    ids = t.score_writes.select("lead_id").distinct()
    return RT.analyst_context(stored_index(t), ids, k=3)


# ---- scoring -----------------------------------------------------------------

def parse_score_replies(spark, tables_dir):
    return SC.parse_score_replies(_t(spark, tables_dir).model_replies)


def score_tier(spark, tables_dir):
    return SC.score_tier_view(_t(spark, tables_dir).score_writes)


def apply_score_rules(spark, tables_dir):
    t = _t(spark, tables_dir)
    return SC.apply_score_rules(_scoring_input(t), t.score_writes, as_of=AS_OF)


def rule_fire_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return SC.rule_fire_counts(SC.apply_score_rules(_scoring_input(t), t.score_writes, as_of=AS_OF))


def score_leads_batch(spark, tables_dir):
    t = _t(spark, tables_dir)
    return SC.score_leads_batch(_scoring_input(t), t.model_replies, as_of=AS_OF)


def upsert_lead_scores(spark, tables_dir):
    return SC.score_store(_t(spark, tables_dir).score_writes)


def score_summary(spark, tables_dir):
    return SC.score_summary(_t(spark, tables_dir).score_writes)


def daily_score_trends(spark, tables_dir):
    return SC.daily_score_trends(_t(spark, tables_dir).score_writes)


def hot_leads(spark, tables_dir):
    return SC.hot_leads(_t(spark, tables_dir).score_writes, 70)


def lead_score_history(spark, tables_dir):
    return SC.score_history(_t(spark, tables_dir).score_writes)


def stale_hot_leads(spark, tables_dir):
    t = _t(spark, tables_dir)
    return SC.stale_hot_leads(_current(t), t.score_writes)


def top_scores(spark, tables_dir):
    return SC.top_scores(_t(spark, tables_dir).score_writes, 50, 0)


def lookup_scores(spark, tables_dir):
    t = _t(spark, tables_dir)
    ids = t.model_replies.where(F.col("task") == "route").select("lead_id")
    return SC.lookup_scores(t.score_writes, ids)


def crm_stage(spark, tables_dir):
    return SC.crm_stage_view(_t(spark, tables_dir).score_writes)


def reply_error_breakdown(spark, tables_dir):
    t = _t(spark, tables_dir)
    replies = t.model_replies.dropDuplicates(["reply_id"])
    store = SC.latest_store_rows(t.score_writes, ["company_name", "final_score"]).select(
        "lead_id", F.col("company_name").alias("_company"), F.col("final_score").alias("_score"))
    with_store = replies.join(store, "lead_id", "left")
    staged = RO.with_decision(SC.parse_score_reply(with_store, out="p"), out="d")
    score_kind = F.col("p.kind")
    route_kind = F.col("d.kind")
    outcome = (F.when(F.col("reply_text").isNull(), "call_failed")
               .when(F.col("task") == "score", score_kind)
               .when(F.col("task") == "route",
                     F.when(route_kind.isin("json", "recovered"), route_kind)
                     .otherwise("no_decision"))
               .otherwise("other"))
    return (staged.withColumn("outcome", outcome)
            .groupBy("task", "model", "outcome")
            .agg(F.count(F.lit(1)).alias("replies"), F.avg("latency_ms").alias("mean_latency_ms")))


# ---- routing -----------------------------------------------------------------

def routing_input(spark, tables_dir):
    return RO.routing_input(_t(spark, tables_dir).score_writes, 0)


def routing_batch(spark, tables_dir):
    return RO.routing_batch(RO.routing_input(_t(spark, tables_dir).score_writes, 0), 2)


def route_by_score(spark, tables_dir):
    return RO.route_by_score(RO.routing_input(_t(spark, tables_dir).score_writes, 0))


def urgency_override(spark, tables_dir):
    return RO.urgency_override(RO.routing_input(_t(spark, tables_dir).score_writes, 0))


def parse_routing_replies(spark, tables_dir):
    t = _t(spark, tables_dir)
    return RO.parse_routing_replies(t.model_replies, t.score_writes)


def recover_routing_replies(spark, tables_dir):
    t = _t(spark, tables_dir)
    return RO.recover_routing_replies(t.model_replies, t.score_writes)


def validate_decisions(spark, tables_dir):
    t = _t(spark, tables_dir)
    return RO.validate_decisions(t.model_replies, t.score_writes)


def route_scored_leads(spark, tables_dir):
    return _decisions(_t(spark, tables_dir))


def decision_counts(spark, tables_dir):
    return RO.decision_counts(_decisions(_t(spark, tables_dir)))


def recent_decisions(spark, tables_dir):
    return RO.recent_decisions(_decisions(_t(spark, tables_dir), with_time=True))


def route_mix(spark, tables_dir):
    return RO.route_mix(_decisions(_t(spark, tables_dir)))


def dispatch_requests(spark, tables_dir):
    return RO.dispatch_requests(_decisions(_t(spark, tables_dir)))


def dispatch_routing_decisions(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.dispatch_decisions(RO.dispatch_requests(_decisions(t)), t.rep_pools, AS_OF)


# ---- webhook actions ---------------------------------------------------------

def verify_webhook_signatures(spark, tables_dir):
    return A.verify_signatures(_t(spark, tables_dir).webhook_events, WEBHOOK_SECRET)


def validate_webhook_requests(spark, tables_dir):
    return A.validate_requests(_t(spark, tables_dir).webhook_events, WEBHOOK_SECRET) \
        .select(*A.REQUEST_COLUMNS)


def webhook_rejects(spark, tables_dir):
    return A.webhook_rejects(A.validate_requests(_t(spark, tables_dir).webhook_events,
                                                 WEBHOOK_SECRET))


def fan_out_actions(spark, tables_dir):
    return A.fan_out_actions(accepted_webhook_requests(_t(spark, tables_dir)))


def assign_reps(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.assign_reps(accepted_webhook_requests(t), t.rep_pools)


def crm_stage_events(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.crm_events(accepted_webhook_requests(t), t.rep_pools)


def gate_alerts(spark, tables_dir):
    return A.gate_alerts(accepted_webhook_requests(_t(spark, tables_dir)))


def alert_messages(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.alert_messages(accepted_webhook_requests(t), t.rep_pools).drop("lead_id")


def alert_outbox(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.alert_outbox(A.alert_messages(accepted_webhook_requests(t), t.rep_pools))


def rep_workload(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.rep_workload(A.assign_reps(accepted_webhook_requests(t), t.rep_pools))


def recent_assignments(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.recent_assignments(A.assign_reps(accepted_webhook_requests(t), t.rep_pools))


def recent_crm_events(spark, tables_dir):
    t = _t(spark, tables_dir)
    return A.recent_crm_events(A.crm_events(accepted_webhook_requests(t), t.rep_pools))


def _handled_requests(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted requests, stored so that each is validated once, with their assignments and CRM events."""
    requests = stored(accepted_webhook_requests(t))
    return requests, A.assign_reps(requests, t.rep_pools), A.crm_events(requests, t.rep_pools)


def rep_response_sla(spark, tables_dir):
    _, assignments, events = _handled_requests(_t(spark, tables_dir))
    return O.rep_response_sla(assignments, events)


def lead_timeline(spark, tables_dir):
    t = _t(spark, tables_dir)
    return H.lead_timeline(t.call_transcripts, D.parse_threads(t.email_threads), t.score_writes,
                           *_handled_requests(t))


def unanswered_threads(spark, tables_dir):
    t = _t(spark, tables_dir)
    return D.unanswered_threads(D.parse_threads(t.email_threads),
                                A.assign_reps(accepted_webhook_requests(t), t.rep_pools))


def link_documents_to_leads(spark, tables_dir):
    """Each loaded document with the lead that its best clue names."""
    t = _t(spark, tables_dir)
    return D.link_documents(documents(t), D.parse_threads(t.email_threads), _current(t))


def webhook_dispatch_batch(spark, tables_dir):
    """Batch form of the webhook stream's result (same rows, one pass)."""
    return A.action_results(accepted_webhook_requests(_t(spark, tables_dir)))
