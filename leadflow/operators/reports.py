"""Summaries and short listings over leads. Aggregations combine map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import leads as L
from leadflow.functions.text import UNICODE_SPACES
from leadflow.operators.ranking import top_n


def _round_half_up(c, digits: int = 1):
    """Round half away from zero (``round`` on a decimal does this; on a double it
    can go the wrong way for values like 2.25)."""
    return F.round(c.cast("decimal(38,10)"), digits).cast("double")


def lead_stats(current: DataFrame) -> DataFrame:
    """Total leads, with budget, in buying stage, mean days inactive (1 decimal)."""
    return current.agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(L.flag(F.col("has_budget"))).alias("has_budget"),
        F.count_if(L.flag(F.col("in_buying_stage"))).alias("in_buying_stage"),
        _round_half_up(F.avg("last_activity_days")).alias("avg_days_inactive"))


def lead_breakdown(current: DataFrame) -> DataFrame:
    """Leads per industry and per deal stage, plus one overall row, in one scan."""
    base = current.select("industry", "deal_stage",
                          L.flag(F.col("has_budget")).alias("_budget"),
                          "num_demo_requests")
    agg = (base.groupingSets([["industry"], ["deal_stage"], []], "industry", "deal_stage")
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("leads"),
                F.count_if("_budget").alias("with_budget"),
                F.coalesce(F.sum("num_demo_requests"), F.lit(0)).cast("bigint").alias("demo_requests")))
    # grouping_id bits: industry is the high bit, deal_stage the low bit.
    dimension = (F.when(F.col("_gid") == 1, "industry").when(F.col("_gid") == 2, "deal_stage")
                 .otherwise("all"))
    value = (F.when(F.col("_gid") == 1, F.col("industry"))
             .when(F.col("_gid") == 2, F.col("deal_stage")))
    return agg.select(dimension.alias("dimension"), value.alias("value"), "leads",
                      "with_budget", "demo_requests")


def stage_funnel(current: DataFrame) -> DataFrame:
    """Leads by normalised stage and temperature, with budget, fit and demo totals."""
    d = F.col("last_activity_days")
    budget = L.flag(F.col("has_budget"))
    buying = L.flag(F.col("in_buying_stage"))
    stage = F.coalesce(F.lower(F.btrim(F.col("deal_stage"), F.lit(UNICODE_SPACES))),
                       F.lit("unknown"))
    rows = current.select(stage.alias("stage"),
                          L.lead_temperature(d).alias("lead_temperature"),
                          budget.alias("_budget"),
                          L.icp_fit(budget, buying, d).alias("_fit"),
                          "num_demo_requests")
    return rows.groupBy("stage", "lead_temperature").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("_budget").alias("with_budget"),
        F.count_if("_fit").alias("icp_fit"),
        F.coalesce(F.sum("num_demo_requests"), F.lit(0)).cast("bigint").alias("demo_requests"))


def preview_leads(current: DataFrame, n: int = 5) -> DataFrame:
    """Seven columns of the ``n`` leads with the smallest id."""
    cols = ["id", "name", "company", "industry", "last_activity_days", "has_budget",
            "in_buying_stage"]
    return current.select(*cols).orderBy("id").limit(n)


def recent_leads(current: DataFrame, limit: int = 50) -> DataFrame:
    """Newest leads by created date (unreadable dates last), ranked."""
    rows = current.select(F.col("id").alias("lead_id"), "name", "company", "deal_stage",
                          L.iso_date(F.col("created_date")).alias("created"))
    ranked = top_n(rows, [F.desc_nulls_last("created"), F.asc("lead_id")], limit)
    return ranked.select("rank", "lead_id", "name", "company", "deal_stage", "created")
