"""CRM lead jobs: current records, staging, enrichment, the lead mart and scoring input.

All of these are narrow projections over one deduplicated scan; the only
shuffle is the latest-export-per-lead aggregation in ``current_leads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import AS_OF
from leadflow.functions import leads as L
from leadflow.functions.text import sanitize, ustrip
from leadflow.operators.ranking import global_rank, where_computed
from leadflow.sources.store import latest_per_key


def as_of_ts(as_of: str = AS_OF):
    return F.lit(as_of).cast("timestamp")


def current_leads(crm: DataFrame) -> DataFrame:
    """One row per lead id: its latest export (verbatim copies count once)."""
    return latest_per_key(crm, ["id"], ["exported_at"])


def stage_leads(current: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rename and cast into the 18-column staging shape."""
    return current.select(
        F.col("id").alias("lead_id"),
        F.col("name").alias("lead_name"),
        F.lower(F.trim("email")).alias("email"),
        F.col("company").alias("company_name"),
        "industry", "employee_count",
        F.col("annual_revenue").alias("annual_revenue_usd"),
        "country", "job_title", "lead_source",
        L.iso_date(F.col("created_date")).alias("lead_created_date"),
        F.col("last_activity_days").alias("days_since_last_activity"),
        F.col("num_website_visits").alias("website_visits"),
        F.col("num_emails_opened").alias("emails_opened"),
        F.col("num_demo_requests").alias("demo_requests"),
        L.flag(F.col("has_budget")).alias("has_budget"),
        L.flag(F.col("in_buying_stage")).alias("in_buying_stage"),
        as_of_ts(as_of).alias("updated_at"))


def enrich_leads(staged: DataFrame) -> DataFrame:
    """Every staged lead plus temperature, engagement, tiers and ideal-customer fit."""
    d = F.col("days_since_last_activity")
    return staged.withColumns({
        "lead_temperature": L.lead_temperature(d),
        "engagement_score": L.engagement_score(F.col("demo_requests"), F.col("emails_opened"),
                                               F.col("website_visits"), d),
        "company_tier": L.company_tier(F.col("employee_count")),
        "revenue_band": L.revenue_band(F.col("annual_revenue_usd")),
        "is_icp_fit": L.icp_fit(F.col("has_budget"), F.col("in_buying_stage"), d),
    })


MART_COLUMNS = [
    "lead_id", "lead_name", "email", "company_name", "job_title", "industry",
    "employee_count", "annual_revenue_usd", "country", "company_tier", "revenue_band",
    "lead_source", "days_since_last_activity", "website_visits", "emails_opened",
    "demo_requests", "engagement_score", "lead_temperature", "has_budget",
    "in_buying_stage", "is_icp_fit", "lead_created_date", "updated_at"]


def is_live() -> Column:
    """False for leads with no engagement, no demos and over 180 days (or unknown days)
    since their last activity."""
    d = F.col("days_since_last_activity")
    dead = ((F.col("engagement_score") == 0) & (F.col("demo_requests") == 0)
            & F.coalesce(d > 180, F.lit(True)))
    return ~F.coalesce(dead, F.lit(False))


def lead_mart(enriched: DataFrame) -> DataFrame:
    """Live leads only."""
    return enriched.where(is_live()).select(*MART_COLUMNS)


def build_mart(crm: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return lead_mart(enrich_leads(stage_leads(current_leads(crm), as_of)))


def scoring_input(current: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The 20 columns the scoring model and rules read."""
    as_of_date = F.to_date(as_of_ts(as_of))
    return current.select(
        F.col("id").cast("string").alias("lead_id"),
        "name",
        F.col("company").alias("company_name"),
        "industry",
        F.coalesce("job_title", F.lit("Unknown")).alias("job_title"),
        F.coalesce("deal_stage", F.lit("Prospecting")).alias("deal_stage"),
        F.coalesce("lead_source", F.lit("Unknown")).alias("lead_source"),
        F.date_sub(as_of_date, F.col("last_activity_days")).alias("last_activity_date"),
        F.coalesce("notes", F.lit("")).alias("notes"),
        F.coalesce("email", F.lit("")).alias("email"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        L.flag(F.col("has_budget")).alias("has_budget"),
        L.flag(F.col("in_buying_stage")).alias("in_buying_stage"),
        "employee_count", "annual_revenue", "country",
        "num_website_visits", "num_emails_opened", "num_demo_requests",
        L.iso_date(F.col("created_date")).alias("created_date"))


def lead_notes_text(current: DataFrame, min_chars: int = 20) -> DataFrame:
    """Each lead's notes then description, for indexing; short texts are skipped."""
    n = F.coalesce("notes", F.lit(""))
    s = F.coalesce("description", F.lit(""))
    return (current.where(F.length(F.concat(n, s)) > min_chars)
            .select(F.col("id").cast("string").alias("lead_id"),
                    ustrip(F.concat(n, F.lit(" "), s)).alias("text")))


def temperature_view(current: DataFrame) -> DataFrame:
    return current.select(F.col("id").alias("lead_id"),
                          F.col("last_activity_days").alias("days"),
                          L.lead_temperature(F.col("last_activity_days")).alias("lead_temperature"))


def engagement_view(current: DataFrame) -> DataFrame:
    return current.select(
        F.col("id").alias("lead_id"),
        L.engagement_score(F.col("num_demo_requests"), F.col("num_emails_opened"),
                           F.col("num_website_visits"), F.col("last_activity_days"))
        .alias("engagement_score"))


def company_tier_view(current: DataFrame) -> DataFrame:
    return current.select(F.col("id").alias("lead_id"), "employee_count",
                          L.company_tier(F.col("employee_count")).alias("company_tier"))


def revenue_band_view(current: DataFrame) -> DataFrame:
    return current.select(F.col("id").alias("lead_id"), "annual_revenue",
                          L.revenue_band(F.col("annual_revenue")).alias("revenue_band"))


def icp_fit_leads(mart: DataFrame) -> DataFrame:
    """Ideal-customer leads, best engaged first.

    The fit filter leaves a small share of leads; the global ranking runs over
    that filtered set only.
    """
    fit = mart.where("is_icp_fit").select(
        "lead_id", "company_name", "engagement_score", "days_since_last_activity",
        "lead_temperature", "company_tier", "revenue_band")
    id_range = F.floor(F.log2(F.greatest(F.col("lead_id"), F.lit(0)) + F.lit(1.0)) * 64)
    ranked = global_rank(fit, [F.desc("engagement_score"), F.asc("lead_id")],
                         {"_score": F.col("engagement_score"), "_range": id_range},
                         [F.desc("_score"), F.asc("_range")])
    return ranked.select("rank", *fit.columns)


def lookup_leads(mart: DataFrame, ids: DataFrame, id_col: str = "lead_id") -> DataFrame:
    """Mart rows whose id, as decimal text, equals a requested id exactly."""
    wanted = ids.select(F.col(id_col).alias("_req")).where(F.col("_req").isNotNull())
    keyed = mart.withColumn("_req", F.col("lead_id").cast("string"))
    return (keyed.join(wanted, "_req", "left_semi")
            .select("lead_id", "lead_name", "company_name", "engagement_score",
                    "lead_temperature", "is_icp_fit", "lead_created_date"))


def days_since_activity(current: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Typed last-activity dates read in three layouts, and days since them."""
    activity = L.typed_date(F.col("last_activity_date"))
    return current.select(
        F.col("id").cast("string").alias("lead_id"),
        F.col("last_activity_date").alias("raw"),
        activity.alias("activity_date"),
        L.days_between(activity, F.to_date(as_of_ts(as_of))).alias("days"))


def sanitize_summaries(current: DataFrame) -> DataFrame:
    """Prompt-safe notes and company names (tool variant also drops backslashes)."""
    return current.select(
        F.col("id").cast("string").alias("lead_id"),
        sanitize(F.col("company")).alias("safe_company"),
        sanitize(F.col("notes")).alias("safe_notes"),
        sanitize(F.col("notes"), drop_backslash=True).alias("tool_notes"))


def unreadable_exports(exports: DataFrame) -> DataFrame:
    """Exports with values that staging would turn into null or false without a word, and those values.

    Missing values are no fault. The flags must be true or false, ``created_date`` a date as yyyy-MM-dd, and
    ``last_activity_date`` one that :func:`days_since_activity` can read.
    """
    written = F.col("created_date")
    readable = {
        "last_activity_date": L.typed_date(F.col("last_activity_date")).isNotNull(),
        **{c: F.lower(ustrip(F.col(c))).isin("true", "false") for c in ("has_budget", "in_buying_stage")},
        "created_date": written.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & L.iso_date(written).isNotNull()}
    bad = F.filter(F.array(*[F.struct(F.lit(c).alias("name"), F.when(
        (ustrip(F.col(c)) != "") & ~F.coalesce(ok, F.lit(False)), F.col(c)).alias("value")) for c, ok in readable.items()]),
        lambda x: x["value"].isNotNull())
    rows = exports.dropDuplicates(["id", "exported_at"]).select("id", "exported_at", bad.alias("bad"))
    return where_computed(rows, F.size("bad") > 0).select(
        "id", "exported_at", F.col("bad.name").alias("bad_columns"), F.col("bad.value").alias("bad_values"))
