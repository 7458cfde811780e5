"""Finding the rows that belong to people who asked to be erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.json import as_string, field, strict_json, vtype
from leadflow.functions.text import file_lead_id, let, ustrip
from leadflow.operators.leads import current_leads

ERASABLE_TABLES = ["crm_leads", "call_transcripts", "email_threads", "model_replies", "score_writes", "webhook_events"]


def _named_in(value: Column) -> Column:
    """The lead that a JSON value names: text as it is, or a whole number."""
    number = F.try_variant_get(value, "$", "double")
    return F.when(vtype(value) == "string", as_string(value)).when(
        (vtype(value) == "number") & (number == F.floor(number)),
        F.try_variant_get(value, "$", "decimal(38,0)").cast("string"))


def _owner(table: str) -> Column:
    """The id of the lead that a row of ``table`` belongs to, as text; null or empty if it names none."""
    in_name = F.when(file_lead_id(F.col("file_name")) != 0, file_lead_id(F.col("file_name")).cast("string"))
    if table == "crm_leads":
        return F.col("id").cast("string")
    if table == "call_transcripts":
        return in_name
    if table == "email_threads":
        lead = let(strict_json(F.col("raw_json")), lambda doc: F.when(
            vtype(field(doc, "messages")) == "array", F.try_variant_get(doc, "$._crm_enrichment.lead_id", "bigint")))
        return F.coalesce(F.nullif(lead, F.lit(0)).cast("string"), in_name)
    if table == "webhook_events":
        return let(strict_json(F.col("body")), lambda doc: _named_in(field(field(doc, "data"), "lead_id")))
    return F.col("lead_id")


def disqualified_leads(exports: DataFrame) -> DataFrame:
    """Ids (text) of the leads whose latest export says that they are disqualified."""
    gone = F.lower(ustrip(F.col("deal_stage"))) == "disqualified"
    return current_leads(exports).where(gone).select(F.col("id").cast("string").alias("lead_id"))


def mark_rows(rows: DataFrame, table: str, requested: DataFrame) -> DataFrame:
    """``rows`` with ``fate``: 'erased' if they belong to a lead in ``requested``, 'unknown' if to none, else 'kept'.

    Each row stays one row, however often its lead or the request is repeated.
    """
    asked = requested.select(F.col("lead_id").alias("_asked")).distinct()
    owned = rows.withColumn("_owner", F.nullif(_owner(table), F.lit("")))
    fate = F.when(F.col("_owner").isNull(), "unknown").when(F.col("_asked").isNotNull(), "erased").otherwise("kept")
    return owned.join(asked, F.col("_owner") == F.col("_asked"), "left").select(*rows.columns, fate.alias("fate"))
