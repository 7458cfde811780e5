"""Action jobs: webhook intake, fan-out, rep assignment, CRM events, alerts, dispatch.

Everything is a column expression except the HMAC check, which runs in an
Arrow-batched pandas UDF so the shared secret never appears in a query plan.
Rep pools are a handful of rows; they are folded into one map value used as a
scalar subquery, so no join on the request side is needed.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.functions.json import as_string, field, strict_json, vtype
from leadflow.functions.text import WS_CLASS, ustrip
from leadflow.operators.ranking import first_per_key, top_n, where_computed
from leadflow.operators.scoring import crm_stage
from leadflow.session import stored
from leadflow.sources.store import TableStore, latest_per_key

KNOWN_ACTIONS = ["assign", "update_crm", "alert"]
OPTIONAL_FIELDS = ["rep", "priority", "reason", "company", "contact"]
ALERT_THRESHOLD = 70
ALERT_FOOTER_LABEL = "Lead routing engine"


# ---- webhook intake ----------------------------------------------------------

def _verdict_udf(secret: str | None):
    key = None if secret is None else secret.encode("utf-8")

    @F.pandas_udf("string")
    def verdict(bodies: pd.Series, signatures: pd.Series) -> pd.Series:
        out = []
        for body, sig in zip(bodies, signatures):
            if key is None:
                out.append("valid")
            elif sig is None or sig == "":
                out.append("missing")
            else:
                digest = hmac.new(key, (body or "").encode("utf-8", "surrogatepass"),
                                  hashlib.sha256).hexdigest()
                ok = hmac.compare_digest(("sha256=" + digest).encode(), sig.encode("utf-8", "surrogatepass"))
                out.append("valid" if ok else "invalid")
        return pd.Series(out)
    return verdict


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per request_id, at its earliest received_at (redeliveries dropped)."""
    return first_per_key(events, ["request_id"], ["received_at"])


def verify_signatures(events: DataFrame, secret: str | None) -> DataFrame:
    """valid / missing / invalid per request. With no secret every request passes."""
    first = first_delivery(events)
    return first.select("request_id", "received_at",
                        _verdict_udf(secret)(F.col("body"), F.col("signature")).alias("verdict"))


def _int_score(v: Column) -> Column:
    """A JSON integer, a number with zero fraction, or integer text; else null."""
    t = vtype(v)
    d = F.try_variant_get(v, "$", "double")
    txt = ustrip(as_string(v))
    return (F.when((t == "number") & (d == F.floor(d)), F.try_variant_get(v, "$", "decimal(38,0)"))
            .when((t == "string") & txt.rlike(r"^[+-]?[0-9]+$"), txt.try_cast("decimal(38,0)")))


def validate_requests(events: DataFrame, secret: str | None) -> DataFrame:
    """Check envelope, then signature, then data; accepted rows become requests."""
    first = first_delivery(events)
    doc = strict_json(F.col("body"))
    data = field(doc, "data")
    env_ok = F.coalesce((vtype(doc) == "object") & (vtype(field(doc, "event")) == "string")
                        & (vtype(data) == "object"), F.lit(False))
    score = _int_score(field(data, "score"))
    act = field(data, "action_type")
    act_t = vtype(act)
    act_items = F.try_variant_get(act, "$", "array<variant>")
    act_ok = (act_t == "string") | ((act_t == "array") & F.forall(
        F.coalesce(act_items, F.array()), lambda x: vtype(x) == "string"))
    opt_ok = [F.coalesce(vtype(field(data, f)).isin("null", "string"), F.lit(True))
              for f in OPTIONAL_FIELDS]
    data_ok = (vtype(field(data, "lead_id")) == "string") & score.between(0, 100) & act_ok
    for ok in opt_ok:
        data_ok = data_ok & ok
    data_ok = F.coalesce(data_ok, F.lit(False))
    verdict = _verdict_udf(secret)(F.col("body"), F.col("signature"))
    checked = first.select("request_id", "received_at", "body", "signature",
                           env_ok.alias("_env"), verdict.alias("_sig"),
                           data_ok.alias("_data"), doc.alias("_doc"))
    code = (F.when(~F.col("_env"), 422).when(F.col("_sig") != "valid", 401)
            .when(~F.col("_data"), 422).otherwise(200))
    kind = (F.when(~F.col("_env"), "invalid_envelope")
            .when(F.col("_sig") == "missing", "missing_signature")
            .when(F.col("_sig") == "invalid", "invalid_signature")
            .when(~F.col("_data"), "invalid_data"))
    d = field(F.col("_doc"), "data")
    a = field(d, "action_type")
    actions = F.when(vtype(a) == "string", F.array(as_string(a))).otherwise(
        F.transform(F.try_variant_get(a, "$", "array<variant>"), as_string))
    accepted = F.col("status_code") == 200

    def keep(c: Column) -> Column:
        return F.when(accepted, c)
    out = checked.withColumn("status_code", code).withColumn("error_kind", kind)
    return out.select(
        "request_id", "received_at", F.col("status_code").cast("int"), "error_kind",
        keep(F.try_variant_get(F.col("_doc"), "$.event", "string")).alias("event"),
        keep(F.try_variant_get(d, "$.lead_id", "string")).alias("lead_id"),
        keep(_int_score(field(d, "score")).cast("int")).alias("score"),
        keep(actions).cast("array<string>").alias("action_type"),
        *[keep(F.try_variant_get(d, f"$.{f}", "string")).alias(f) for f in OPTIONAL_FIELDS],
        "body", "signature")


REQUEST_COLUMNS = ["request_id", "received_at", "status_code", "error_kind", "event", "lead_id",
                   "score", "action_type", "rep", "priority", "reason", "company", "contact"]


def accepted_requests(validated: DataFrame) -> DataFrame:
    return where_computed(validated, F.col("status_code") == 200).select(*REQUEST_COLUMNS)


def webhook_rejects(validated: DataFrame) -> DataFrame:
    return where_computed(validated, F.col("status_code") != 200).select(
        "request_id", "received_at", "status_code", "error_kind", "body", "signature")


# ---- fan-out -----------------------------------------------------------------

def _no_actions(actions: Column) -> Column:
    """No action requested: an empty list, or an empty action text."""
    return (F.size(actions) == 0) | ((F.size(actions) == 1) & (F.get(actions, F.lit(0)) == ""))


def fan_out_actions(requests: DataFrame) -> DataFrame:
    """One row per requested action (repeats kept); missing and unknown ones marked."""
    acts = F.coalesce(F.col("action_type"), F.array().cast("array<string>"))
    none = F.array(F.struct(F.lit(None).cast("int").alias("i"), F.lit(None).cast("string").alias("name")))
    listed = F.transform(acts, lambda a, i: F.struct(i.alias("i"), a.alias("name")))
    rows = requests.select("request_id", "lead_id", F.explode(
        F.when(_no_actions(acts), none).otherwise(listed)).alias("_a"))
    action = F.col("_a.name")
    return rows.select(
        "request_id", "lead_id", F.col("_a.i").alias("action_i"), action.alias("action"),
        F.when(F.col("_a.i").isNull(), "skipped").when(action.isin(*KNOWN_ACTIONS), "dispatch")
        .otherwise("error").alias("status"),
        F.when(F.col("_a.i").isNull(), F.lit("no action_type provided"))
        .when(~F.coalesce(action.isin(*KNOWN_ACTIONS), F.lit(False)),
              F.concat(F.lit("unknown action type: "), action)).alias("reason"))


def _wants(action: str) -> Column:
    return F.array_contains(F.coalesce(F.col("action_type"), F.array().cast("array<string>")),
                            action)


# ---- rep assignment ----------------------------------------------------------

def pool_map(pools: DataFrame) -> Column:
    """The rep pools as one ``map<priority, array<rep>>`` value (reps by slot)."""
    per = pools.groupBy("priority").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "rep"))),
                    lambda x: x["rep"]).alias("reps"))
    return per.agg(F.map_from_entries(F.collect_list(F.struct("priority", "reps")))).scalar()


def hash_index(key: Column, n: Column) -> Column:
    """First 8 hex digits of MD5(key), as an unsigned integer, modulo n."""
    return F.pmod(F.conv(F.substr(F.md5(key), F.lit(1), F.lit(8)), 16, 10).cast("bigint"), n)


def pool_rep(lead_id: Column, priority: Column, pools: Column) -> Column:
    pool = F.coalesce(F.try_element_at(pools, priority), F.try_element_at(pools, F.lit("low")))
    return F.try_element_at(pool, (hash_index(lead_id, F.size(pool)) + 1).cast("int"))


def assigned_rep(pools: Column) -> Column:
    """The request's rep if non-empty, else a stable pick from its priority's pool."""
    own = F.col("rep")
    return F.when(own.isNotNull() & (own != ""), own).otherwise(
        pool_rep(F.col("lead_id"), F.col("priority"), pools))


def _epoch_id(prefix: str, ts: Column) -> Column:
    return F.concat(F.lit(prefix), F.col("lead_id"), F.lit("_"),
                    F.unix_seconds(ts).cast("string"))


def assignments(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """The rep assignment of each request that asks for 'assign', with its ``request_id``."""
    return where_computed(requests, _wants("assign")).select(
        _epoch_id("asgn_", F.col("received_at")).alias("id"), "lead_id",
        assigned_rep(pool_map(pools)).alias("rep"), "score", "priority", "reason",
        F.col("received_at").alias("assigned_at"), "request_id")


def assign_reps(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """One rep assignment per request that asks for 'assign'; the last one of a lead within a second."""
    return latest_per_key(assignments(requests, pools), ["id"], ["assigned_at", "request_id"]).drop("request_id")


def routed_rep(pools: Column) -> Column:
    """Rep shown on CRM events and alerts: the assigned rep when assignment is also
    requested, else the request's rep, else 'unassigned'."""
    return F.when(_wants("assign"), assigned_rep(pools)).otherwise(
        F.coalesce(F.col("rep"), F.lit("unassigned")))


def _split_name(contact: Column) -> tuple[Column, Column]:
    words = F.filter(F.split(F.coalesce(contact, F.lit("")), WS_CLASS + "+"), lambda w: w != "")
    first = F.coalesce(F.get(words, F.lit(0)), F.lit(""))
    last = F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), " ")
    return first, last


def stage_updates(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """The stage-update event of each request that asks for 'update_crm', with its ``request_id``."""
    stage = crm_stage(F.col("score"))
    first, last = _split_name(F.col("contact"))
    rows = where_computed(requests, _wants("update_crm")).select(
        _epoch_id("crm_", F.col("received_at")).alias("event_id"), "lead_id",
        F.lit("stage_update").alias("event_type"), stage.alias("stage"), "score",
        routed_rep(pool_map(pools)).alias("rep"),
        F.coalesce("company", F.lit("")).alias("company"),
        F.coalesce("contact", F.lit("")).alias("contact"),
        F.col("received_at").alias("created_at"), "request_id", "reason",
        first.alias("_first"), last.alias("_last"))
    payload = F.struct(
        F.col("stage").alias("dealstage"), F.lit("IN_PROGRESS").alias("hs_lead_status"),
        F.col("score").alias("lead_score"), F.col("rep").alias("hubspot_owner_id"),
        F.col("company").alias("company"), F.col("_first").alias("firstname"),
        F.col("_last").alias("lastname"),
        F.coalesce("reason", F.lit("")).alias("engine_reason"),
        F.lit("1.0").alias("engine_version"))
    return rows.select("event_id", "lead_id", "event_type", "stage", "score", "rep",
                       "company", "contact", "created_at", payload.alias("payload"), "request_id")


def crm_events(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """One event per request that asks for 'update_crm'; the last one of a lead within a second."""
    return latest_per_key(stage_updates(requests, pools), ["event_id"], ["created_at", "request_id"]).drop("request_id")


# ---- alerts ------------------------------------------------------------------

def gate_alerts(requests: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Whether each requested alert is sent or skipped for its low score."""
    below = F.col("score") < threshold
    return where_computed(requests, _wants("alert")).select(
        "request_id", "lead_id", "score",
        F.when(below, "skipped").otherwise("sent").alias("status"),
        F.when(below, F.format_string(f"score %d < threshold {threshold}", F.col("score")))
        .alias("reason"))


def sent_alerts(requests: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """The requests whose alert :func:`gate_alerts` lets through."""
    return where_computed(requests, _wants("alert") & (F.col("score") >= threshold))


def _capitalize(c: Column) -> Column:
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def alert_messages(requests: DataFrame, pools: DataFrame,
                   threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Header, four fields, reason and a UTC-minute footer for each alert that is sent."""
    sent = sent_alerts(requests, threshold)
    p = F.coalesce(F.col("priority"), F.lit("low"))
    emoji = (F.when(p == "high", ":fire:").when(p == "medium", ":large_yellow_circle:")
             .otherwise(":white_circle:"))
    contact = F.when(F.length(F.col("contact")) > 0,
                     F.concat(F.lit(" ("), F.col("contact"), F.lit(")"))).otherwise(F.lit(""))
    header = F.concat(emoji, F.lit(" New "), F.upper(p), F.lit(" priority lead — "),
                      F.coalesce(F.col("company"), F.col("lead_id")), contact)
    fields = F.array(
        F.concat(F.lit("*Lead ID:*\n`"), F.col("lead_id"), F.lit("`")),
        F.concat(F.lit("*Score:*\n"), F.col("score").cast("string"), F.lit("/100")),
        F.concat(F.lit("*Assigned to:*\n"), routed_rep(pool_map(pools))),
        F.concat(F.lit("*Priority:*\n"), _capitalize(p)))
    why = F.concat(F.lit("*Why:*\n"), F.coalesce(F.col("reason"), F.lit("")))
    footer = F.concat(F.lit(ALERT_FOOTER_LABEL + " · "),
                      F.date_format("received_at", "yyyy-MM-dd HH:mm"), F.lit(" UTC"))
    return sent.select("request_id", "lead_id", header.alias("header"), fields.alias("fields"),
                       why.alias("why"), footer.alias("footer"))


def _text(kind: str, c: Column) -> Column:
    return F.struct(F.lit(kind).alias("type"), c.alias("text"))


def alert_payload() -> Column:
    """Chat message JSON: header, fields, reason, divider and footer blocks."""
    text = _text
    blocks = [
        F.to_json(F.struct(F.lit("header").alias("type"), text("plain_text", F.col("header")).alias("text"))),
        F.to_json(F.struct(F.lit("section").alias("type"),
                           F.transform("fields", lambda f: text("mrkdwn", f)).alias("fields"))),
        F.to_json(F.struct(F.lit("section").alias("type"), text("mrkdwn", F.col("why")).alias("text"))),
        F.to_json(F.struct(F.lit("divider").alias("type"))),
        F.to_json(F.struct(F.lit("context").alias("type"),
                           F.array(text("mrkdwn", F.col("footer"))).alias("elements"))),
    ]
    return F.concat(F.lit('{"blocks": ['), F.concat_ws(", ", *blocks), F.lit("]}"))


Transport = Callable[[str, str], bool]


def post_to(url: str, timeout_s: float = 5.0) -> Transport:
    """A transport that posts alerts as JSON to a chat webhook; true if it accepts them.

    The alert's id goes along as idempotency key.
    """
    def post(alert_id: str, payload: str) -> bool:
        request = Request(url, payload.encode(), {"Content-Type": "application/json", "Idempotency-Key": alert_id})
        with urlopen(request, timeout=timeout_s) as response:
            return 200 <= response.status < 300
    return post


def alert_outbox(messages: DataFrame) -> DataFrame:
    """Outbox rows with a stable id per alert, as recorded when nothing is posted."""
    return messages.select(F.concat(F.lit("alert_"), F.col("request_id")).alias("alert_id"), "lead_id",
                           F.lit("mock").alias("mode"), F.lit("ok").alias("status"), alert_payload().alias("payload"))


OUTBOX = "alert_id string, lead_id string, mode string, status string, payload string, posts int, last_run int, accepted_run int"


def deliver_alerts(alerts: DataFrame, store: TableStore, transport: Transport, name: str = "alert_outbox") -> None:
    """Posts each alert that has not been accepted yet, and keeps the outcome in the outbox.

    ``alerts`` has the rows of :func:`alert_outbox`. New ones enter the outbox as ``pending``. A post makes an
    alert ``ok`` or, if it is refused or fails, ``error``; those are posted again by the next run, accepted ones never.
    Alerts that were recorded without a transport count as accepted. ``posts`` counts the attempts.

    The outcomes are written once all alerts are through. A run that dies before repeats its posts;
    their ids let the receiver drop the repeats.
    """
    new = alerts.select("alert_id", "lead_id", F.lit("live").alias("mode"), F.lit("pending").alias("status"), "payload",
                        F.lit(0).alias("posts"), F.lit(0).alias("last_run"), F.lit(None).cast("int").alias("accepted_run"))
    run = 1
    if store.exists(name):
        outbox = store.read(name)
        for column, value in (("posts", 0), ("last_run", 0), ("accepted_run", None)):
            if column not in outbox.columns:
                outbox = outbox.withColumn(column, F.lit(value).cast("int"))
        run += outbox.agg(F.max("last_run")).first()[0] or 0
        new = new.join(outbox.select("alert_id"), "alert_id", "left_anti").unionByName(
            outbox.where("status != 'ok'").select(*new.columns))

    def post(batches):
        for rows in batches:
            accepted = []
            for alert_id, payload in zip(rows.alert_id, rows.payload):
                try:
                    accepted.append(bool(transport(alert_id, payload)))
                except Exception:
                    accepted.append(False)
            yield rows.assign(status=["ok" if a else "error" for a in accepted], posts=rows.posts + 1, last_run=run,
                              accepted_run=pd.Series([run if a else None for a in accepted], rows.index, "Int32"))

    store.upsert(stored(new.mapInPandas(post, OUTBOX)), name, "alert_id")


# ---- reports -----------------------------------------------------------------

def rep_workload(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("rep", "priority").agg(
        F.count(F.lit(1)).alias("assignments"), F.countDistinct("lead_id").alias("leads"),
        F.avg("score").alias("mean_score"), F.min("assigned_at").alias("first_at"),
        F.max("assigned_at").alias("last_at"))


def recent_assignments(assignments: DataFrame, limit: int = 50) -> DataFrame:
    rows = assignments.select("id", "lead_id", "rep", "priority", "assigned_at")
    return top_n(rows, [F.desc("assigned_at"), F.asc("id")], limit).select(
        "rank", *rows.columns)


def recent_crm_events(events: DataFrame, limit: int = 50) -> DataFrame:
    rows = events.select("event_id", "lead_id", "stage", "rep", "created_at")
    return top_n(rows, [F.desc("created_at"), F.asc("event_id")], limit).select(
        "rank", *rows.columns)


# ---- dispatch ----------------------------------------------------------------

def action_results(requests: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per accepted request: each distinct requested action mapped to its status."""
    acts = F.array_distinct(F.coalesce(F.col("action_type"), F.array().cast("array<string>")))
    none = _no_actions(F.coalesce(F.col("action_type"), F.array().cast("array<string>")))
    def status(a: Column) -> Column:
        return (F.when(a.isin("assign", "update_crm"), F.lit("ok"))
                .when(a == "alert", F.when(F.col("score") < threshold, "skipped").otherwise("ok"))
                .otherwise(F.lit("error")))
    results = F.when(none, F.create_map().cast("map<string,string>")).otherwise(
        F.map_from_arrays(acts, F.transform(acts, status)))
    return requests.select("request_id", "received_at", "event", "lead_id",
                           F.when(none, "skipped").otherwise("dispatched").alias("dispatch_status"),
                           results.alias("results"))


def dispatch_decisions(requests: DataFrame, pools: DataFrame, as_of: str = AS_OF,
                       threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """One result row per routing request and action (assign, update_crm, alert)."""
    ts = F.lit(as_of).cast("timestamp")
    pm = pool_map(pools)
    rep = assigned_rep(pm)
    base = requests.select("lead_id", "score", "priority", "rep", "action_type",
                           F.explode(F.array_distinct("action_type")).alias("action"))
    epoch = F.unix_seconds(ts).cast("string")
    record = (F.when(F.col("action") == "assign", F.concat(F.lit("asgn_"), F.col("lead_id"), F.lit("_"), epoch))
              .when(F.col("action") == "update_crm", F.concat(F.lit("crm_"), F.col("lead_id"), F.lit("_"), epoch)))
    status = (F.when(F.col("action").isin("assign", "update_crm"), "ok")
              .when(F.col("action") == "alert",
                    F.when(F.col("score") < threshold, "skipped").otherwise("ok"))
              .otherwise("error"))
    return base.select(
        "lead_id", "action", status.alias("status"),
        F.when(F.col("action") == "assign", rep)
        .when(F.col("action") == "update_crm", routed_rep(pm)).alias("rep"),
        F.when(F.col("action") == "update_crm", crm_stage(F.col("score"))).alias("stage"),
        record.alias("record_id"))


# The one action of each flow, by the event that calls it.
FLOWS = {"lead.routed": "assign", "lead.updated": "update_crm", "lead.scored": "alert"}


def flow_requests(requests: DataFrame, flows: dict[str, str] | None = None) -> DataFrame:
    """Requests to flows that always do one thing: whatever actions they name, theirs is the flow's own."""
    names = F.create_map(*[F.lit(x) for pair in (flows or FLOWS).items() for x in pair])
    action = F.try_element_at(names, F.col("event"))
    return where_computed(requests.withColumn("action_type", F.array(action)), F.get("action_type", 0).isNotNull())


def flow_results(requests: DataFrame, pools: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """What became of each of :func:`flow_requests`, with the id of the record it left."""
    action, skipped = F.get("action_type", 0), _wants("alert") & (F.col("score") < threshold)
    return requests.select(
        "request_id", "lead_id", action.alias("action"), F.when(skipped, "skipped").otherwise("ok").alias("status"),
        routed_rep(pool_map(pools)).alias("rep"), F.when(_wants("update_crm"), crm_stage(F.col("score"))).alias("stage"),
        F.when(_wants("assign"), _epoch_id("asgn_", F.col("received_at")))
        .when(_wants("update_crm"), _epoch_id("crm_", F.col("received_at")))
        .when(~skipped, F.concat(F.lit("alert_"), "request_id")).alias("record_id"))


def custom_dispatch(requests: DataFrame,
                    handlers: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Dispatch through a registry of handlers ``name -> (DataFrame -> DataFrame)``.

    Each handler receives the requests that ask for its action and returns rows
    with at least ``request_id`` and ``status``. Actions with no handler give an
    ``error`` row. Results are one row per request and action.
    """
    fanned = fan_out_actions(requests).where(F.col("status") != "skipped")
    parts = []
    for name, fn in handlers.items():
        ids = fanned.where(F.col("action") == name).select("request_id").distinct()
        subset = requests.join(ids, "request_id", "left_semi")
        out = fn(subset).select("request_id", F.lit(name).alias("action"),
                                F.col("status").cast("string").alias("status"))
        parts.append(out)
    unknown = fanned.where(~F.col("action").isin(*handlers.keys())).select(
        "request_id", "action", F.lit("error").alias("status"))
    result = unknown
    for p in parts:
        result = result.unionByName(p)
    return result
