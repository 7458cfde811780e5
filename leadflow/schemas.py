"""Declared schemas of the input tables (no inference at scan time)."""

from pyspark.sql import types as T

S, I, L, B, TS, D = (T.StringType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType(), T.DoubleType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRM_LEADS = _struct(
    ("id", L), ("name", S), ("company", S), ("email", S), ("phone", S),
    ("industry", S), ("job_title", S), ("lead_source", S), ("deal_stage", S),
    ("last_activity_days", I), ("last_activity_date", S), ("has_budget", S),
    ("in_buying_stage", S), ("num_website_visits", I), ("num_emails_opened", I),
    ("num_demo_requests", I), ("annual_revenue", L), ("employee_count", I),
    ("country", S), ("created_date", S), ("notes", S), ("description", S),
    ("exported_at", TS))

CALL_TRANSCRIPTS = _struct(("file_name", S), ("content", S), ("modified_at", TS))

EMAIL_THREADS = _struct(("file_name", S), ("raw_json", S), ("modified_at", TS))

MODEL_REPLIES = _struct(
    ("reply_id", L), ("lead_id", S), ("task", S), ("model", S),
    ("requested_at", TS), ("latency_ms", I), ("reply_text", S), ("error", S))

SCORE_WRITES = _struct(
    ("write_seq", L), ("lead_id", S), ("company_name", S), ("job_title", S),
    ("deal_stage", S), ("llm_score", I), ("final_score", I), ("score_delta", I),
    ("tier", S), ("reasoning", S), ("top_signals", S), ("rules_fired", S),
    ("rule_reasons", S), ("raw_llm_response", S), ("scored_at", TS))

WEBHOOK_EVENTS = _struct(("request_id", S), ("received_at", TS), ("body", S),
                         ("signature", S))

REP_POOLS = _struct(("priority", S), ("rep", S), ("slot", I))

SIGNAL_QUERIES = _struct(("query_id", I), ("query_text", S))

TABLES = {
    "crm_leads": CRM_LEADS,
    "call_transcripts": CALL_TRANSCRIPTS,
    "email_threads": EMAIL_THREADS,
    "model_replies": MODEL_REPLIES,
    "score_writes": SCORE_WRITES,
    "webhook_events": WEBHOOK_EVENTS,
    "rep_pools": REP_POOLS,
    "signal_queries": SIGNAL_QUERIES,
}

# Stored score rows, with list columns decoded.
LEAD_SCORES = _struct(
    ("lead_id", S), ("company_name", S), ("job_title", S), ("deal_stage", S),
    ("llm_score", I), ("final_score", I), ("score_delta", I), ("tier", S),
    ("final_tier", S), ("reasoning", S), ("top_signals", T.ArrayType(S)),
    ("rules_fired", T.ArrayType(S)), ("rule_reasons", T.ArrayType(S)),
    ("raw_llm_response", S), ("scored_at", TS))

CHUNK_INDEX = _struct(("id", S), ("text", S), ("source", S), ("lead_id", S),
                      ("chunk_i", I), ("embedding", T.ArrayType(T.FloatType())))
