"""Streaming jobs: webhook dispatch and live score upkeep.

Both read their log as a file stream; the checkpoint records which files were consumed,
so a restart neither skips nor repeats input. Each batch has a fixed cost, so a log of many
small files needs few of them.

* Webhooks: a table of deliveries tells which requests were handled. Only requests that are
  new, or turn out to have been delivered earlier, go on to the actions, whose rows are
  appended. Of the history, a batch reads the ids and times of requests that may be
  delivered again. It takes files up to a number of bytes.
* Score replies: each batch upserts the latest reply and the score of its leads. As that rewrites
  what is stored, a batch takes all files that have arrived.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.operators import actions as A
from leadflow.operators import leads as LD
from leadflow.operators import scoring as SC
from leadflow.plans.jobs import WEBHOOK_SECRET
from leadflow.schemas import MODEL_REPLIES, WEBHOOK_EVENTS
from leadflow.session import apply_job_conf, run_folder, stored
from leadflow.sources.store import TableStore, latest_per_key
from leadflow.sources.tables import read_table


BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, tables_dir: str, table: str, schema, **options) -> DataFrame:
    """A table as a file stream, whether it is one file or a folder of part files."""
    return spark.readStream.schema(schema).options(**options).parquet(f"{tables_dir.rstrip('/')}/{table}.parque[t]")


def not_delivered_before(requests: DataFrame, deliveries: DataFrame, redelivered_within: str = "7 days") -> DataFrame:
    """The requests that ``deliveries`` lacks, or has only with a later time.

    Requests that came more than ``redelivered_within`` before the last delivery are dropped. Of the deliveries,
    only those up to twice as old are read, as no older one can be repeated.
    """
    last = deliveries.agg(F.unix_micros(F.max("received_at"))).first()[0]
    if last is None:
        return requests
    keep = int(pd.Timedelta(redelivered_within).total_seconds() * 1_000_000)
    known = (deliveries.where(F.col("received_at") >= F.timestamp_micros(F.lit(last - 2 * keep)))
             .groupBy("request_id").agg(F.min("received_at").alias("_known")))
    return (requests.where(F.col("received_at") >= F.timestamp_micros(F.lit(last - keep))).join(known, "request_id", "left")
            .where(F.col("_known").isNull() | (F.col("received_at") < F.col("_known"))).drop("_known"))


def _append_all(store: TableStore, tables: dict[str, DataFrame], writer: str, batch: int) -> None:
    """Appends to every table; one that fails leaves the others done and is reported last.

    The error makes the stream repeat the batch, which adds only what is missing.
    """
    failed: dict[str, Exception] = {}
    for name, rows in tables.items():
        try:
            store.append(rows, name, writer, batch)
        except Exception as error:
            failed[name] = error
    if failed:
        raise RuntimeError(f"not written: {', '.join(failed)}") from next(iter(failed.values()))


def start_webhook_dispatch(spark: SparkSession, tables_dir: str, store: TableStore,
                           checkpoint: str, pools: DataFrame, secret: str | None,
                           redelivered_within: str = "7 days"):
    """Start the webhook stream; returns the StreamingQuery.

    Appends each batch's requests to ``webhook_rejects`` or ``webhook_results``, and what they ask for
    to ``rep_assignments``, ``crm_events`` and ``alert_outbox``. :func:`dispatched` reads these tables.
    ``webhook_deliveries`` comes last: requests count as handled once all else is written.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        validated = A.validate_requests(batch, secret).select(*A.REQUEST_COLUMNS, "body", "signature")
        resumed = store.exists("webhook_deliveries")
        if resumed:
            validated = not_delivered_before(validated, store.read("webhook_deliveries"), redelivered_within)
        validated = stored(validated)
        if resumed and validated.isEmpty():  # only redeliveries, or requests that expired
            return
        accepted = A.accepted_requests(validated)
        alerts = A.alert_outbox(A.alert_messages(accepted, pools))
        _append_all(store, {
            "webhook_rejects": A.webhook_rejects(validated),
            "webhook_results": A.action_results(accepted),
            "rep_assignments": A.assignments(accepted, pools),
            "crm_events": A.stage_updates(accepted, pools).withColumn("payload", F.to_json("payload")),
            "alert_outbox": alerts.join(accepted.select(
                F.concat(F.lit("alert_"), "request_id").alias("alert_id"), "request_id", "received_at"), "alert_id"),
        }, checkpoint, epoch_id)
        store.append(validated.select("request_id", "received_at"), "webhook_deliveries", checkpoint, epoch_id)

    events = _stream(spark, tables_dir, "webhook_events", WEBHOOK_EVENTS, maxBytesPerTrigger=BATCH_BYTES)
    return (events.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# The time of delivery in each table, and the key of what a lead can have once a second.
DISPATCHED = {
    "webhook_rejects": ("received_at", None), "webhook_results": ("received_at", None), "alert_outbox": ("received_at", None),
    "rep_assignments": ("assigned_at", "id"), "crm_events": ("created_at", "event_id")}


def dispatched(store: TableStore, name: str) -> DataFrame:
    """A table of the webhook stream as it stands: what was done for the earliest delivery of each request."""
    at, record = DISPATCHED[name]
    earliest = store.read("webhook_deliveries").groupBy("request_id").agg(F.min("received_at").alias(at))
    rows = store.read(name).join(earliest, ["request_id", at], "left_semi")
    return latest_per_key(rows, [record], [at, "request_id"]) if record else rows


def webhook_dispatch_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the webhook log as a stream; returns one result row per accepted request.

    The files of a stored log can be in any order, so no request expires while it is read.
    """
    apply_job_conf(spark)
    folder = run_folder(spark)
    store = TableStore(spark, f"{folder}/tables")
    pools = read_table(spark, tables_dir, "rep_pools")
    q = start_webhook_dispatch(spark, tables_dir, store, f"{folder}/checkpoint/webhooks", pools, WEBHOOK_SECRET,
                               redelivered_within="10000 days")
    q.awaitTermination()
    return dispatched(store, "webhook_results")


def start_score_stream(spark: SparkSession, tables_dir: str, store: TableStore,
                       checkpoint: str, leads: DataFrame, as_of: str = AS_OF):
    """Start the score-reply stream; returns the StreamingQuery.

    Each micro-batch keeps each lead's newest score reply (requested_at, then
    reply_id) among the stored and the arriving ones, and scores the leads of the
    batch from it. A batch that is repeated after a failure scores them again, so no
    reply is lost between the two writes; ``lead_scores`` is upserted by lead_id.
    ``leads`` are worked out once, at the start.
    """
    leads = stored(leads)

    def process(batch: DataFrame, epoch_id: int) -> None:
        arrived = SC.latest_reply_per_lead(batch, "score")
        store.upsert(arrived, "score_replies", "lead_id", ["requested_at", "reply_id"], keep_newer=True)
        changed = store.read("score_replies").join(arrived.select("lead_id"), "lead_id", "left_semi")
        scored = SC.score_from_replies(leads, changed, as_of=as_of)
        store.upsert(scored, "lead_scores", "lead_id")

    replies = _stream(spark, tables_dir, "model_replies", MODEL_REPLIES)
    return (replies.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def score_reply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the model-reply log as a stream; returns the resulting lead_scores."""
    apply_job_conf(spark)
    folder = run_folder(spark)
    store = TableStore(spark, f"{folder}/tables")
    leads = LD.scoring_input(LD.current_leads(read_table(spark, tables_dir, "crm_leads")), AS_OF)
    q = start_score_stream(spark, tables_dir, store, f"{folder}/checkpoint/scores", leads)
    q.awaitTermination()
    if store.exists("lead_scores"):
        scores = store.read("lead_scores")
    else:
        none = read_table(spark, tables_dir, "model_replies").limit(0)
        scores = SC.score_from_replies(leads, SC.latest_reply_per_lead(none, "score"))
    return scores.select(
        "lead_id", "llm_score", "final_score", "score_delta", "tier", "final_tier",
        "reasoning", "rules_fired", "scored_at")
