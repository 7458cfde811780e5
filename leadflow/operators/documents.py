"""Transcript and email-thread jobs: parse, quarantine, flatten, ingest, chunk.

Thread files are parsed once into a VARIANT; everything per message (headers,
body cleaning, joining) is a higher-order expression over that value, so a
thread never leaves its row and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.json import field, strict_json, vtype
from leadflow.functions.text import INLINE_WS, WS_CLASS, chunk_pieces, clean_html, file_lead_id, file_stem, ustrip
from leadflow.operators.ranking import global_rank, where_computed
from leadflow.session import stored

MESSAGE_SEPARATOR = "\n\n---\n\n"


def transcript_lead_ids(calls: DataFrame) -> DataFrame:
    return calls.select("file_name", file_lead_id(F.col("file_name")).alias("lead_id"))


def parse_threads(threads: DataFrame) -> DataFrame:
    """Adds ``doc`` (the thread as VARIANT) and ``reason`` (null when readable)."""
    doc = strict_json(F.col("raw_json"))
    parsed = threads.withColumn("doc", doc)
    reason = (F.when(F.col("doc").isNull(), "invalid_json")
              .when(vtype(F.col("doc")) != "object", "not_object")
              .when(F.coalesce(vtype(field(F.col("doc"), "messages")) != "array",
                               F.lit(True)), "no_messages"))
    return parsed.withColumn("reason", reason)


def rejected_threads(parsed: DataFrame) -> DataFrame:
    """Thread files that cannot be read, with the reason."""
    return where_computed(parsed, F.col("reason").isNotNull()).select("file_name", "reason")


def _messages(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.messages", "array<variant>")


def _headers(msg: Column, *names: str) -> Column:
    headers = F.try_variant_get(msg, "$.payload.headers",
                                "array<struct<name:string,value:string>>")
    return F.filter(F.coalesce(headers, F.array()), lambda h: h["name"].isin(*names))


def _last_header(msg: Column, name: str) -> Column:
    return F.try_element_at(_headers(msg, name), F.lit(-1))["value"]


def _header(msg: Column, name: str) -> Column:
    return F.coalesce(_last_header(msg, name), F.lit("unknown"))


def _thread_lead() -> Column:
    return F.coalesce(F.try_variant_get(F.col("doc"), "$._crm_enrichment.lead_id", "bigint"),
                      F.lit(0).cast("bigint"))


def _body(msg: Column) -> Column:
    return F.try_variant_get(msg, "$.payload.body.data", "string")


def clean_email_html(parsed: DataFrame) -> DataFrame:
    """One row per message of a readable thread: its body as plain text."""
    return (where_computed(parsed, F.col("reason").isNull())
            .select("file_name", F.posexplode(_messages(F.col("doc"))).alias("msg_i", "msg"))
            .select("file_name", F.col("msg_i").cast("int"),
                    clean_html(_body(F.col("msg"))).alias("text")))


def flatten_threads(parsed: DataFrame) -> DataFrame:
    """One text per readable thread: dated sender line and cleaned body per message."""
    def render(m):
        return F.concat(F.lit("["), _header(m, "Date"), F.lit("] FROM: "), _header(m, "From"),
                        F.lit("\n"), clean_html(_body(m)))
    text = F.array_join(F.transform(_messages(F.col("doc")), render), MESSAGE_SEPARATOR)
    return (where_computed(parsed, F.col("reason").isNull())
            .select("file_name", _thread_lead().alias("lead_id"), text.alias("text")))


def _sent_at(message: Column) -> Column:
    """When a message was sent; the file's own time if it has none before the year 10000."""
    stamp = ustrip(F.try_variant_get(message, "$.internalDate", "string"))
    millis = F.when(stamp.rlike(r"^[+-]?[0-9]+$"), stamp.try_cast("bigint"))
    millis = F.when(F.abs(millis) < 253_402_300_800_000, millis)
    return F.coalesce(F.timestamp_millis(millis), F.col("modified_at"))


def thread_messages(parsed: DataFrame) -> DataFrame:
    """Lead, position, sender and time of each message."""
    message = F.col("msg")
    return (where_computed(parsed, F.col("reason").isNull())
            .select("file_name", "modified_at", _thread_lead().alias("lead_id"),
                    F.posexplode(_messages(F.col("doc"))).alias("msg_i", "msg"))
            .select("file_name", "lead_id", "msg_i", _header(message, "From").alias("sender"),
                    _sent_at(message).alias("sent_at")))


def unanswered_threads(parsed: DataFrame, assignments: DataFrame) -> DataFrame:
    """Threads whose last message came from the other side, longest wait first, with the lead's rep.

    The last message is found inside the thread's own row. Messages without labels were
    received. ``assignments`` has ``lead_id``, ``id``, ``assigned_at`` and ``rep``; the latest counts.
    """
    last = F.array_max(F.transform(_messages(F.col("doc")), lambda m, i: F.struct(_sent_at(m), i.alias("i"))))["i"]
    sent = F.array_contains(F.try_variant_get(F.col("last"), "$.labelIds", "array<string>"), "SENT")
    threads = (where_computed(parsed, F.col("reason").isNull())
               .select("file_name", "modified_at", _thread_lead().alias("lead_id"),
                       F.explode(F.slice(_messages(F.col("doc")), last + 1, 1)).alias("last")))
    waiting = where_computed(threads.withColumn("received", ~F.coalesce(sent, F.lit(False))), F.col("received")).select(
        "file_name", "lead_id", _sent_at(F.col("last")).alias("waiting_since"),
        _header(F.col("last"), "From").alias("sender"), _last_header(F.col("last"), "Subject").alias("subject"))
    reps = assignments.groupBy(F.col("lead_id").alias("lead")).agg(
        F.max_by("rep", F.struct("assigned_at", "id")).alias("rep"))
    found = waiting.join(reps, F.col("lead_id").cast("string") == F.col("lead"), "left").drop("lead")
    day = F.coalesce(F.unix_date(F.to_date("waiting_since")), F.lit(-2**31))
    return global_rank(found, [F.asc("waiting_since"), F.asc("file_name")], {"_day": day}, [F.asc("_day")]).select(
        "rank", "file_name", "lead_id", "waiting_since", "sender", "subject", "rep")


HEADER_LEAD = r"(?dmi)^_*lead(?:_+id)?_*:_*([0-9]+)_*$".replace("_", INLINE_WS)
CLUES = ["loaded", "file_name", "header", "email"]


def link_documents(docs: DataFrame, parsed_threads: DataFrame, leads: DataFrame) -> DataFrame:
    """``docs`` with ``lead_id`` and ``clue``, the first clue that names one of the ``leads`` (``id``, ``email``).

    Clues are the lead id found on loading, a number in the file name, a line like 'Lead ID: 12' in a
    call, and a lead's address among those that sent or got a thread's messages. An address list
    that fits several leads names none. Documents without a clue have null in both columns.
    """
    docs = stored(docs.withColumn("document", F.monotonically_increasing_id()))
    is_call = F.col("source_type") == "gong_transcript"
    header = F.when(is_call, F.regexp_extract("raw_content", HEADER_LEAD, 1).try_cast("bigint"))
    numbers = docs.select("document", F.posexplode(F.array(
        "lead_id", file_lead_id(F.col("filename")), header)).alias("clue", "lead")).where("lead != 0")
    named = numbers.join(leads.select(F.col("id").cast("bigint").alias("lead")).distinct(), "lead", "left_semi")

    people = F.flatten(F.transform(_messages(F.col("doc")), lambda m: F.transform(
        _headers(m, "From", "To"), lambda h: F.split(F.lower(h["value"]), rf"(?:{WS_CLASS}|[,;<>\"()])+"))))
    addresses = where_computed(parsed_threads, F.col("reason").isNull()).select(
        F.col("file_name").alias("filename"), F.explode(F.array_distinct(F.flatten(people))).alias("address"))
    known = leads.select(F.col("id").cast("bigint").alias("lead"), F.lower(ustrip(F.col("email"))).alias("address"))
    written = (addresses.join(known.where("address != ''"), "address").groupBy("filename")
               .agg(F.min("lead").alias("lead"), F.max("lead").alias("other")).where("lead = other"))
    by_mail = docs.where(~is_call).select("document", "filename").join(written, "filename").select(
        "document", F.lit(3).alias("clue"), "lead")

    first = named.select("document", "clue", "lead").unionByName(by_mail).groupBy("document").agg(
        F.min(F.struct("clue", "lead")).alias("first"))
    clue = F.get(F.array(*map(F.lit, CLUES)), F.col("first.clue"))
    return docs.drop("lead_id").join(first, "document", "left").select(
        *[c for c in docs.columns if c not in ("document", "lead_id")], F.col("first.lead").alias("lead_id"), clue.alias("clue"))


def loaded_files(calls: DataFrame, parsed_threads: DataFrame | None = None) -> DataFrame:
    """Lead and time of each call file that :func:`raw_transcripts` loads, and of each thread if given."""
    files = calls.where(F.col("file_name").endswith(".txt")).select(
        "file_name", file_lead_id(F.col("file_name")).cast("bigint").alias("lead_id"), "modified_at")
    if parsed_threads is None:
        return files
    return files.unionByName(where_computed(parsed_threads, F.col("reason").isNull()).select(
        "file_name", _thread_lead().alias("lead_id"), "modified_at"))


def raw_transcripts(calls: DataFrame, parsed_threads: DataFrame) -> DataFrame:
    """Calls (``*.txt``) and readable threads as one five-column document table."""
    call_docs = calls.where(F.col("file_name").endswith(".txt")).select(
        F.col("file_name").alias("filename"),
        file_lead_id(F.col("file_name")).alias("lead_id"),
        F.lit("gong_transcript").alias("source_type"),
        F.col("content").alias("raw_content"))
    thread_docs = flatten_threads(parsed_threads).select(
        F.col("file_name").alias("filename"), "lead_id",
        F.lit("gmail_api").alias("source_type"), F.col("text").alias("raw_content"))
    return (call_docs.unionByName(thread_docs)
            .withColumn("char_count", F.length("raw_content").cast("bigint")))


def preview_transcripts(docs: DataFrame, n: int = 100) -> DataFrame:
    return docs.select("lead_id", "filename", "source_type", "char_count",
                       F.concat(F.substr("raw_content", F.lit(1), F.lit(n)), F.lit("..."))
                       .alias("content_preview"))


def transcript_chunks(docs: DataFrame, size: int = 300, overlap: int = 50) -> DataFrame:
    """Chunks of every document, id ``transcript_{stem}_{i}``."""
    pieces = chunk_pieces(ustrip(F.col("raw_content")), size, overlap)
    exploded = docs.select("filename", "lead_id",
                           F.posexplode(pieces).alias("chunk_i", "text"))
    return exploded.select(
        F.concat(F.lit("transcript_"), file_stem(F.col("filename")), F.lit("_"),
                 F.col("chunk_i").cast("string")).alias("id"),
        F.col("lead_id").cast("string").alias("lead_id"),
        F.lit("transcript").alias("source"),
        F.col("chunk_i").cast("int"), "text")


def note_chunks(notes: DataFrame, size: int = 300, overlap: int = 50) -> DataFrame:
    """Chunks of each lead's notes text, id ``lead_{id}_note_{i}``."""
    exploded = notes.select("lead_id", F.posexplode(chunk_pieces(F.col("text"), size, overlap))
                            .alias("chunk_i", "text"))
    return exploded.select(
        F.concat(F.lit("lead_"), F.col("lead_id"), F.lit("_note_"),
                 F.col("chunk_i").cast("string")).alias("id"),
        "lead_id", F.lit("lead_notes").alias("source"), F.col("chunk_i").cast("int"), "text")


def source_counts(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    d = docs.groupBy(F.col("source_type").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    c = chunks.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return (d.select(F.lit("document").alias("kind"), "source", "n")
            .unionByName(c.select(F.lit("chunk").alias("kind"), "source", "n")))
