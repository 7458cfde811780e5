"""Jobs around the model steps, the end-to-end run and the extension points.

Model output is written to the run's table store before anything branches on
it, so a model is called once per row even when several later steps read the
replies (a lazy plan would call it again for each action).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.operators import actions as A
from leadflow.operators import documents as D
from leadflow.operators import leads as LD
from leadflow.operators import models as M
from leadflow.operators import retrieval as RT
from leadflow.operators import routing as RO
from leadflow.operators import scoring as SC
from leadflow.operators.ranking import where_computed
from leadflow.plans import jobs
from leadflow.plans.table_jobs import dispatch
from leadflow.session import apply_job_conf
from leadflow.sources.store import TableStore
from leadflow.sources.tables import Tables
from leadflow.session import run_folder


def _prompts(t: Tables, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    leads = LD.scoring_input(LD.current_leads(t.crm_leads), AS_OF)
    context = RT.scoring_context(index, leads, k=5)
    return leads, M.scoring_prompts(leads, context)


def scoring_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    _, prompts = _prompts(t, jobs.stored_index(t))
    return prompts


def judge_leads(spark: SparkSession, tables_dir: str, factory=None) -> DataFrame:
    """One scoring reply per current lead (stand-in judge unless a model is given)."""
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    _, prompts = _prompts(t, jobs.stored_index(t))
    return M.judge_leads(prompts, factory)


def _analyst_inputs(t: Tables, index: DataFrame) -> DataFrame:
    inputs = RO.routing_input(t.score_writes, 0)
    context = RT.analyst_context(index, inputs.select("lead_id"), k=3)
    return M.analyst_prompts(inputs, context)


def summarize_leads(spark: SparkSession, tables_dir: str, factory=None) -> DataFrame:
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    return M.summarize_leads(_analyst_inputs(t, jobs.stored_index(t)), factory)


def decide_routes(spark: SparkSession, tables_dir: str, factory=None) -> DataFrame:
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    summaries = M.summarize_leads(_analyst_inputs(t, jobs.stored_index(t)))
    return M.decide_routes(summaries, RO.routing_input(t.score_writes, 0), factory)


def run_pipeline(spark: SparkSession, tables_dir: str, store: TableStore,
                 judge=None, analyst=None, strategist=None, as_of: str = AS_OF,
                 transport: A.Transport | None = None, version: str = "1") -> DataFrame:
    """Ingest, index, score, route and act over all leads; returns dispatch results.

    Assignments, CRM events and alerts are in their tables afterwards; alerts are posted if a ``transport`` is given.
    Models are asked only what the ``store`` has no answer to; a new ``version`` asks them everything again.

    Stored after each stage that a later stage reads more than once or that
    called a model: raw tables, the chunk index, lead scores, decisions.
    """
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    current = LD.current_leads(t.crm_leads)
    store.replace(current, "raw_leads")
    parsed = D.parse_threads(t.email_threads)
    store.replace(D.raw_transcripts(t.call_transcripts, parsed), "raw_transcripts")
    store.replace(D.rejected_threads(parsed), "rejected_threads")
    raw = store.read("raw_leads")
    store.replace(LD.build_mart(t.crm_leads, as_of), "lead_mart")

    chunks = D.transcript_chunks(store.read("raw_transcripts")).unionByName(
        D.note_chunks(LD.lead_notes_text(raw)))
    store.upsert(RT.embed_chunks(chunks), "chunk_index", "id")
    index = store.read("chunk_index")

    leads = LD.scoring_input(raw, as_of)
    prompts = M.scoring_prompts(leads, RT.scoring_context(index, leads, k=5))
    replies = M.judge_leads(prompts, judge, (store, f"judge {version}")).select(
        "lead_id", F.col("reply").alias("reply_text"), "error")
    store.replace(replies, "score_replies")
    scored = SC.score_from_replies(leads, store.read("score_replies"), as_of=as_of)
    store.upsert(scored, "lead_scores", "lead_id")

    scores = store.read("lead_scores")
    inputs = scores.select("lead_id", "company_name", F.col("final_score").alias("score"),
                           F.coalesce("reasoning", F.lit("")).alias("rep_notes"))
    context = RT.analyst_context(index, inputs.select("lead_id"), k=3)
    summaries = M.summarize_leads(M.analyst_prompts(inputs, context), analyst, (store, f"analyst {version}"))
    store.replace(summaries, "summaries")
    routed = M.decide_routes(store.read("summaries"), inputs, strategist, (store, f"strategist {version}"))
    store.replace(routed, "route_replies")
    rows = (store.read("route_replies").where(F.col("reply_text").isNotNull())
            .join(inputs.select("lead_id", F.col("company_name").alias("_company"),
                                F.col("score").alias("_score")), "lead_id"))
    decided = where_computed(RO.with_decision(rows), F.col("d.kind").isin("json", "recovered"))
    err, ok = RO.validation()
    decisions = decided.select("lead_id", F.col("d.company_name").alias("company_name"),
                               F.col("d.score").alias("score"), F.col("d.priority").alias("priority"),
                               F.col("d.urgency").alias("urgency"),
                               F.col("d.rep_tier").alias("rep_tier"),
                               F.col("d.reason").alias("reason"),
                               (F.col("d.kind") == "recovered").alias("recovered"),
                               ok.alias("is_valid"), err.alias("error_kind"))
    store.replace(decisions, "routing_decisions")
    return dispatch(store, RO.dispatch_requests(store.read("routing_decisions")), t.rep_pools, as_of, transport)


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark)
    return run_pipeline(spark, tables_dir, TableStore(spark, f"{folder}/tables"))


def custom_rules_example() -> list[SC.Rule]:
    """The default rules plus two of a team's own: enterprise companies get a
    floor and leads without a known source are capped."""
    return SC.default_rules() + [
        SC.Rule("enterprise_floor", F.col("employee_count") >= 1000, "floor", 50,
                "Enterprise company — score floored at 50"),
        SC.Rule("unknown_source", F.col("lead_source") == "Unknown", "cap", 60,
                "Lead source unknown — score capped at 60"),
    ]


def apply_custom_rules(spark: SparkSession, tables_dir: str, rules=None) -> DataFrame:
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    leads = LD.scoring_input(LD.current_leads(t.crm_leads), AS_OF)
    return SC.apply_score_rules(leads, t.score_writes, rules or custom_rules_example(), AS_OF)


def _handler_status(status: str):
    def handler(requests: DataFrame) -> DataFrame:
        return requests.select("request_id", F.lit(status).alias("status"))
    return handler


def custom_action_handlers(spark: SparkSession, tables_dir: str, handlers=None) -> DataFrame:
    """Dispatch accepted webhook requests through a handler registry.

    The default registry keeps the three built-in actions and replaces the
    alert with a threshold check of its own.
    """
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    requests = jobs.accepted_webhook_requests(t)

    def alert(reqs: DataFrame) -> DataFrame:
        return reqs.select("request_id", F.when(F.col("score") >= A.ALERT_THRESHOLD, "ok")
                           .otherwise("skipped").alias("status"))
    registry = handlers or {"assign": _handler_status("ok"),
                            "update_crm": _handler_status("ok"), "alert": alert}
    return A.custom_dispatch(requests, registry)
