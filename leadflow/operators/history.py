"""Lead history: versions across exports, duplicates, the timeline, and who needs a new score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.functions.text import collapse_ws, ustrip
from leadflow.operators.actions import sent_alerts
from leadflow.operators.components import connected_components
from leadflow.operators.documents import loaded_files, thread_messages
from leadflow.operators.ranking import global_rank
from leadflow.operators.scoring import latest_reply_per_lead, parse_score_reply
from leadflow.session import stored
from leadflow.sources.store import latest_per_key

OPEN = " "  # stands for the stage after the last stay; stages have no white space around them


def lead_versions(exports: DataFrame) -> DataFrame:
    """One row for each state of a lead, with the time it held.

    A version starts where an export differs from the lead's export just before it.
    Exact copies follow each other in that order, so they never start one.
    """
    by_time = Window.partitionBy("id").orderBy("exported_at")
    state = [c for c in exports.columns if c not in ("id", "exported_at")]
    before = F.col("_before")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in state]))
    starts = (exports.withColumn("_before", F.lag(F.struct(*state)).over(by_time))
              .withColumn("changed_columns", F.when(before.isNull(), F.array().cast("array<string>"))
                          .otherwise(changed))
              .where(before.isNull() | (F.size("changed_columns") > 0)))
    until = F.lead("exported_at").over(by_time)
    return starts.select(
        "id", *state, F.row_number().over(by_time).alias("version"),
        F.col("exported_at").alias("valid_from"), until.alias("valid_to"),
        until.isNull().alias("is_current"), "changed_columns")


# ---- duplicates ----------------------------------------------------------------

def _comparable(text: str) -> Column:
    return F.nullif(F.lower(ustrip(collapse_ws(F.col(text)))), F.lit(""))


def _same(leads: DataFrame, keys: list[str]) -> DataFrame:
    """Links each lead to the first one with the same keys, which spares the pairs among them."""
    known = leads.select("id", *keys).dropna()
    first = known.groupBy(*keys).agg(F.min("id").alias("b"))
    return known.join(first, keys).select(F.col("id").alias("a"), "b")


def duplicate_leads(current: DataFrame) -> DataFrame:
    """Groups of leads that share an email, or name and company, also through other leads.

    Of each group the lead with the latest activity is the one to keep.
    """
    leads = current.select("id", "last_activity_days", *[
        _comparable(c).alias(f"_{c}") for c in ("email", "name", "company")])
    groups = connected_components(_same(leads, ["_email"]).unionAll(_same(leads, ["_name", "_company"])))
    days = F.col("last_activity_days")
    members = leads.join(groups, F.col("id") == F.col("node")).select("id", "root", days)
    chosen = members.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(days.isNull(), days, F.col("id").alias("id")))["id"].alias("best"))
    return members.join(chosen, F.col("root") == F.col("group_id")).select(
        F.col("id").alias("lead_id"), "group_id", "group_size", (F.col("id") == F.col("best")).alias("keep"))


def merge_duplicates(current: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record for each person, and which lead id became which.

    Each column holds the value of the lead to keep or, where that is missing, of the latest exported duplicate
    that has one. The latest score of any of the merged leads follows.
    """
    groups = duplicate_leads(current)
    members = stored(current.join(groups.select(F.col("lead_id").alias("id"), "group_id", "keep"), "id", "left")
                     .withColumns({"group_id": F.coalesce("group_id", "id"), "keep": F.coalesce("keep", F.lit(True))}))
    order = F.struct("keep", "exported_at", (-F.col("id")).alias("first"))
    columns = [c for c in current.columns if c not in ("id", "exported_at")]

    def known(name: str) -> Column:
        value = F.col(name)
        return ustrip(value) != "" if dict(current.dtypes)[name] == "string" else value.isNotNull()

    people = members.groupBy("group_id").agg(
        F.min(F.when(F.col("keep"), F.col("id"))).alias("lead_id"),
        *[F.max_by(c, F.when(known(c), order)).alias(c) for c in columns],
        F.array_sort(F.collect_list("id")).alias("merged_ids"))
    became = members.select(F.col("id").alias("old_id"), "group_id").join(
        people.select("group_id", "lead_id"), "group_id")
    latest = latest_per_key(writes.select("lead_id", "write_seq", "final_score", "scored_at"), ["lead_id"], ["write_seq"])
    scores = became.select("group_id", F.col("old_id").cast("string").alias("lead_id")).join(latest, "lead_id").groupBy(
        "group_id").agg(F.max_by(F.struct("final_score", "scored_at"), "write_seq").alias("score"))
    merged = people.join(scores, "group_id", "left").select(
        "lead_id", *columns, "merged_ids", "score.final_score", "score.scored_at")
    return merged, became.select("old_id", "lead_id")


# ---- stages --------------------------------------------------------------------

def stage_durations(exports: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """How long leads stay in each deal stage, by the stage they go to next; the last stay lasts until ``as_of``.

    Medians are read off at their rank, so no task gathers all stays of a stage.
    """
    stage = F.lower(ustrip(F.coalesce("deal_stage", F.lit("unknown"))))
    in_time = Window.partitionBy("id").orderBy("exported_at")
    rows = exports.select("id", "exported_at", stage.alias("stage")).dropDuplicates(["id", "exported_at"])
    stays = rows.withColumn("before", F.lag("stage").over(in_time)).where("before is null or before != stage")
    end = F.coalesce(F.lead("exported_at").over(in_time), F.lit(as_of).cast("timestamp"))
    days = (F.unix_micros(end) - F.unix_micros("exported_at")) / 86_400_000_000
    stays = stored(stays.select("id", "exported_at", "stage", F.coalesce(F.lead("stage").over(in_time), F.lit(OPEN)).alias("next_stage"),
                                days.alias("days")))
    keys = ["stage", "next_stage"]
    sums = stays.groupBy(*keys).agg(F.count("*").alias("stays"), F.countDistinct("id").alias("leads"), F.avg("days").alias("mean_days"))
    ranked = global_rank(stays, [F.asc("days"), F.asc("id"), F.asc("exported_at")], {"_day": F.floor("days")}, [F.asc("_day")], keys=keys)
    middle = F.col("rank").isin(F.floor((F.col("stays") + 1) / 2), F.floor(F.col("stays") / 2) + 1)
    medians = ranked.join(sums.select(*keys, "stays"), keys).where(middle).groupBy(*keys).agg(F.avg("days").alias("median_days"))
    return sums.join(medians, keys).select(
        "stage", F.nullif("next_stage", F.lit(OPEN)).alias("next_stage"), "stays", "leads", "mean_days", "median_days")


# ---- timeline ------------------------------------------------------------------

def lead_timeline(calls: DataFrame, parsed_threads: DataFrame, writes: DataFrame, requests: DataFrame,
                  assignments: DataFrame, crm_events: DataFrame) -> DataFrame:
    """Everything that happened with each lead, numbered by time.

    Events are numbered inside a day and shifted by the counts of earlier days, so a
    busy lead is spread over tasks. Documents that belong to no lead are left out.
    """
    def events(df: DataFrame, kind: str, ref: Column, at: str, detail: Column | None = None) -> DataFrame:
        return df.select(F.col("lead_id").cast("string").alias("lead_id"), F.col(at).alias("happened_at"),
                         F.lit(kind).alias("kind"), ref.cast("string").alias("ref"),
                         (F.lit(None) if detail is None else detail).cast("string").alias("detail"))

    messages = thread_messages(parsed_threads).where("lead_id != 0")
    rows = (events(loaded_files(calls).where("lead_id != 0"), "call", F.col("file_name"), "modified_at")
            .unionAll(events(messages, "email", F.concat("file_name", F.lit("#"), "msg_i"), "sent_at", F.col("sender")))
            .unionAll(events(writes, "score", F.col("write_seq"), "scored_at", F.col("final_score")))
            .unionAll(events(assignments, "assignment", F.col("id"), "assigned_at", F.col("rep")))
            .unionAll(events(crm_events, "crm_update", F.col("event_id"), "created_at", F.col("stage")))
            .unionAll(events(sent_alerts(requests), "alert", F.col("request_id"), "received_at")))
    numbered = global_rank(rows, [F.asc("happened_at"), F.asc("kind"), F.asc("ref")],
                           {"_day": F.to_date("happened_at")}, [F.asc("_day")], "event_i", ["lead_id"])
    return numbered.select("lead_id", "event_i", "happened_at", "kind", "ref", "detail")


# ---- re-scoring ----------------------------------------------------------------

def leads_to_rescore(exports: DataFrame, replies: DataFrame, calls: DataFrame,
                     parsed_threads: DataFrame) -> DataFrame:
    """Current leads whose last score is missing, broken or older than what is known, and why."""
    leads = lead_versions(exports).where("is_current").select(
        F.col("id").cast("string").alias("lead_id"), F.col("valid_from").alias("changed_at"))
    files = loaded_files(calls, parsed_threads).groupBy(F.col("lead_id").cast("string").alias("lead_id")).agg(
        F.max("modified_at").alias("document_at"))
    last = parse_score_reply(latest_reply_per_lead(replies, "score")).select(
        "lead_id", "requested_at", F.col("reply_text").isNull().alias("failed"),
        (F.col("p.parse_error").isNotNull() | F.col("p.not_object")).alias("unreadable"))
    asked = F.col("requested_at")
    reason = (F.when(asked.isNull(), "never_scored").when(F.col("failed"), "call_failed")
              .when(F.col("unreadable"), "unreadable").when(F.col("changed_at") > asked, "lead_changed")
              .when(F.col("document_at") > asked, "new_documents"))
    return (leads.join(last, "lead_id", "left").join(files, "lead_id", "left")
            .select("lead_id", reason.alias("reason"), "requested_at").where(F.col("reason").isNotNull()))
