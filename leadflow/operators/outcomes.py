"""What came of leads: deals against scores, follow-up times of reps, chances to win."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.text import ustrip
from leadflow.operators.ranking import global_rank, where_computed
from leadflow.operators.scoring import distinct_replies, parse_score_reply, score_tier
from leadflow.session import stored
from leadflow.sources.store import latest_per_key


def deal_outcome(stage: Column) -> Column:
    """'won', 'lost' or 'open'."""
    plain = F.lower(ustrip(stage))
    return F.when(plain == "closed won", "won").when(plain == "closed lost", "lost").otherwise("open")


def closed_deals(exports: DataFrame) -> DataFrame:
    """``lead_id``, ``outcome`` and ``closed_at`` of leads that are won or lost by their latest export.

    A deal closed with the first export after the last one that told otherwise.
    """
    rows = exports.select("id", "exported_at", deal_outcome(F.col("deal_stage")).alias("outcome"))
    last = rows.groupBy("id", "outcome").agg(F.max("exported_at").alias("at"))
    newest = last.groupBy("id").agg(F.max_by("outcome", "at").alias("final"))
    other = (last.join(newest, "id").groupBy("id", "final")
             .agg(F.max(F.when(F.col("outcome") != F.col("final"), F.col("at"))).alias("other_at"))
             .where("final != 'open'"))
    return (rows.join(other, "id").where("other_at is null or exported_at > other_at")
            .groupBy(F.col("id").cast("string").alias("lead_id"), F.col("final").alias("outcome"))
            .agg(F.min("exported_at").alias("closed_at")))


def score_outcomes(exports: DataFrame, replies: DataFrame) -> DataFrame:
    """Win rate for each model and tier, by the last readable score before the deal closed."""
    rows = replies.where("task = 'score' and reply_text is not null").select(
        "lead_id", "model", "reply_id", "requested_at", "reply_text")
    before = rows.join(closed_deals(exports), "lead_id").where("requested_at < closed_at")
    read = parse_score_reply(before).select(
        "lead_id", "model", "reply_id", "requested_at", "outcome", "p.llm_score",
        (F.col("p.parse_error").isNull() & ~F.col("p.not_object")).alias("readable"))
    last = latest_per_key(read.where("readable"), ["lead_id", "model"], ["requested_at", "reply_id"])
    won = F.count_if(F.col("outcome") == "won")
    return last.groupBy("model", score_tier(F.col("llm_score")).alias("tier")).agg(
        F.count("*").alias("leads"), won.alias("won"), (won / F.count("*")).alias("win_rate"),
        F.avg("llm_score").alias("mean_score"))


# ---- follow-up times -------------------------------------------------------------

def with_next_event(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """``rep``, ``assigned_at`` and ``next_at``, the lead's first event strictly after it.

    Looks for the event on the same day, then takes the first one of the next day that has any;
    so a busy lead is spread over tasks.
    """
    none = F.lit(None).cast("timestamp")
    both = (assignments.select("lead_id", "rep", F.col("assigned_at").alias("at"), none.alias("event_at"))
            .unionAll(events.select("lead_id", F.lit(None), "created_at", "created_at"))
            .withColumn("day", F.to_date("at")))
    backwards = Window.partitionBy("lead_id", "day").orderBy(F.desc("at"), F.asc_nulls_first("event_at"))
    later_days = (Window.partitionBy("lead_id").orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    later = both.groupBy("lead_id", "day").agg(F.min("event_at").alias("first_at")).select(
        "lead_id", "day", F.last("first_at", ignorenulls=True).over(later_days).alias("later_at"))
    same_day = F.last("event_at", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("today_at", same_day).where("event_at is null").join(later, ["lead_id", "day"])
            .select("rep", F.col("at").alias("assigned_at"), F.coalesce("today_at", "later_at").alias("next_at")))


def rep_response_sla(assignments: DataFrame, events: DataFrame, max_hours: int = 48) -> DataFrame:
    """For each rep, how soon assigned leads got their next CRM event."""
    hours = (F.unix_micros("next_at") - F.unix_micros("assigned_at")) / F.lit(3.6e9)
    rows = with_next_event(assignments, events).select("rep", hours.alias("hours"))
    totals = rows.groupBy("rep").agg(
        F.count("*").alias("assignments"), F.count("hours").alias("followed_up"),
        F.count_if(F.col("hours") <= max_hours).alias("within_48h"), F.avg("hours").alias("mean_hours"))
    ranked = global_rank(rows.dropna(), [F.asc("hours")], {"_hour": F.floor("hours")}, [F.asc("_hour")], keys=["rep"])
    middle = (ranked.join(totals.select("rep", "followed_up"), "rep")
              .where(F.abs(2 * F.col("rank") - F.col("followed_up") - 1) <= 1)
              .groupBy("rep").agg(F.avg("hours").alias("median_hours")))
    return totals.join(middle, "rep", "left")


# ---- chances to win --------------------------------------------------------------

AMOUNTS = ["employee_count", "annual_revenue_usd", "days_since_last_activity", "website_visits",
           "emails_opened", "demo_requests", "engagement_score"]
GROUPS = ["job_title", "industry", "country", "company_tier", "revenue_band", "lead_source",
          "lead_temperature", "has_budget", "in_buying_stage", "is_icp_fit"]


def win_features(mart: DataFrame) -> DataFrame:
    """The mart with amounts on a log scale, group names in lower case and the lead's age in days."""
    age = F.datediff("updated_at", "lead_created_date")
    return mart.withColumns(
        {c: F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in AMOUNTS}
        | {c: F.lower(ustrip(F.col(c).cast("string"))) for c in GROUPS}
        | {"age": F.log1p(F.greatest(age, F.lit(0)).cast("double"))})


def fit_win_model(features: DataFrame) -> PipelineModel:
    """A logistic regression on all rows whose ``won`` is known; both outcomes must occur."""
    hasher = FeatureHasher(inputCols=[*AMOUNTS, *GROUPS, "age"], outputCol="features", numFeatures=4096)
    regression = LogisticRegression(labelCol="label", regParam=0.05, maxIter=200, tol=1e-8)
    return Pipeline(stages=[hasher, regression]).fit(
        features.where("won is not null").withColumn("label", F.col("won").cast("double")))


def win_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("win_probability", F.get(vector_to_array("probability"), F.lit(1)))


def win_model_quality(features: DataFrame, parts: int = 5) -> DataFrame | None:
    """Quality on closed leads held out of a trial fit: one part in ``parts``, by id hash.

    Gives ``leads``, ``log_loss``, ``base_log_loss`` (of always giving the share of wins in the rows fitted)
    and ``auc``; none if either side lacks an outcome.
    """
    closed = features.where("won is not null").withColumn(
        "held_out", F.pmod(F.xxhash64("lead_id"), F.lit(parts)) == 0)
    kinds = closed.groupBy("held_out").agg(F.count_distinct("won").alias("n"),
                                           F.avg(F.col("won").cast("double")).alias("share")).collect()
    if sum(r.n for r in kinds) < 4:
        return None
    share = next(r.share for r in kinds if not r.held_out)
    judged = win_probability(fit_win_model(closed.where("not held_out")), closed.where("held_out"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(
        judged.withColumn("label", F.col("won").cast("double")))

    def loss(p: Column) -> Column:
        return F.avg(-F.log(F.greatest(F.when(F.col("won"), p).otherwise(1 - p), F.lit(1e-15))))

    return judged.agg(F.count("*").alias("leads"), loss(F.col("win_probability")).alias("log_loss"),
                      loss(F.lit(share)).alias("base_log_loss"), F.lit(auc).alias("auc"))


def compare_score_models(replies: DataFrame, hot: int = 70) -> DataFrame:
    """Every two scoring models on the leads that both have scored, each by its latest readable reply.

    Leads are counted by their two scores first; all figures, ranks included, come from those counts.
    """
    parsed = parse_score_reply(distinct_replies(replies, "score").where("reply_text is not null"))
    readable = where_computed(parsed, F.col("p.kind") == "ok").select(
        "model", "lead_id", "requested_at", "reply_id", F.col("p.llm_score").alias("score"))
    scores = stored(latest_per_key(readable, ["model", "lead_id"], ["requested_at", "reply_id"]).select("model", "lead_id", "score"))
    sides = [scores.select("lead_id", F.col("model").alias(f"model_{x}"), F.col("score").alias(x)) for x in "ab"]
    pair = ["model_a", "model_b"]
    counts = stored(sides[0].join(sides[1], "lead_id").where("model_a < model_b").groupBy(*pair, "a", "b").agg(F.count("*").alias("n")))
    ranked = counts
    for x in "ab":
        below = Window.partitionBy(*pair).orderBy(x)
        ranks = counts.groupBy(*pair, x).agg(F.sum("n").alias("same")).select(
            *pair, x, (F.sum("same").over(below) - (F.col("same") - 1) / 2).alias(f"rank_{x}"))
        ranked = ranked.join(ranks, [*pair, x])
    n, a, b = F.col("n"), F.col("a"), F.col("b")
    middle = (F.sum("n").over(Window.partitionBy(*pair)) + 1) / 2
    ranked = ranked.withColumns({"off_a": F.col("rank_a") - middle, "off_b": F.col("rank_b") - middle})
    spread = F.sqrt(F.sum(n * F.col("off_a") ** 2) * F.sum(n * F.col("off_b") ** 2))
    return ranked.groupBy(*pair).agg(
        F.sum("n").alias("leads"), (F.sum(n * (b - a)) / F.sum("n")).alias("mean_change"),
        (F.sum(n * F.abs(b - a)) / F.sum("n")).alias("mean_abs_change"),
        F.when(spread > 0, F.sum(n * F.col("off_a") * F.col("off_b")) / spread).alias("rank_correlation"),
        *[F.coalesce(F.sum(F.when(which, n)), F.lit(0)).alias(name) for name, which in (
            ("hot_both", (a >= hot) & (b >= hot)), ("hot_only_a", (a >= hot) & (b < hot)), ("hot_only_b", (a < hot) & (b >= hot)))])
