"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views named after them and returns
the same rows and columns as the job of the same name. Tests run both and
compare; nothing here is used by the jobs themselves.
"""

CURRENT_LEADS = """current_leads AS (
  SELECT * FROM crm_leads
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1)"""

FLAGS = """
  coalesce(lower(trim(has_budget)) = 'true', false) AS has_budget_flag,
  coalesce(lower(trim(in_buying_stage)) = 'true', false) AS buying_flag"""

ENRICHED_LEADS = f"""WITH {CURRENT_LEADS},
staged AS (
  SELECT id AS lead_id, name AS lead_name, lower(trim(email)) AS email,
         company AS company_name, industry, employee_count,
         annual_revenue AS annual_revenue_usd, country, job_title, lead_source,
         try_strptime(created_date, '%Y-%m-%d')::DATE AS lead_created_date,
         last_activity_days AS days_since_last_activity,
         num_website_visits AS website_visits, num_emails_opened AS emails_opened,
         num_demo_requests AS demo_requests,
         coalesce(lower(trim(has_budget)) = 'true', false) AS has_budget,
         coalesce(lower(trim(in_buying_stage)) = 'true', false) AS in_buying_stage,
         TIMESTAMPTZ '2027-01-01 00:00:00+00' AS updated_at
  FROM current_leads),
enriched AS (
  SELECT *,
    CASE WHEN days_since_last_activity <= 7 THEN 'hot'
         WHEN days_since_last_activity <= 30 THEN 'warm'
         WHEN days_since_last_activity <= 90 THEN 'cool' ELSE 'cold' END AS lead_temperature,
    least(100, 20 * demo_requests + 5 * emails_opened + 3 * website_visits
          + CASE WHEN days_since_last_activity <= 7 THEN 20
                 WHEN days_since_last_activity <= 14 THEN 10 ELSE 0 END)::INTEGER AS engagement_score,
    CASE WHEN employee_count >= 1000 THEN 'enterprise' WHEN employee_count >= 200 THEN 'mid_market'
         WHEN employee_count >= 50 THEN 'smb' ELSE 'startup' END AS company_tier,
    CASE WHEN annual_revenue_usd >= 100000000 THEN 'large' WHEN annual_revenue_usd >= 10000000 THEN 'mid'
         WHEN annual_revenue_usd >= 1000000 THEN 'small' ELSE 'micro' END AS revenue_band,
    coalesce(has_budget AND in_buying_stage AND days_since_last_activity <= 30, false) AS is_icp_fit
  FROM staged)"""

LEAD_MART = ENRICHED_LEADS + """
SELECT lead_id, lead_name, email, company_name, job_title, industry, employee_count,
       annual_revenue_usd, country, company_tier, revenue_band, lead_source,
       days_since_last_activity, website_visits, emails_opened, demo_requests,
       engagement_score, lead_temperature, has_budget, in_buying_stage, is_icp_fit,
       lead_created_date, updated_at
FROM enriched
WHERE NOT coalesce(engagement_score = 0 AND demo_requests = 0
                   AND coalesce(days_since_last_activity > 180, true), false)"""

ICP_FIT_LEADS = "WITH mart AS (" + LEAD_MART + """)
SELECT row_number() OVER (ORDER BY engagement_score DESC, lead_id)::INTEGER AS rank, lead_id,
       company_name, engagement_score, days_since_last_activity, lead_temperature,
       company_tier, revenue_band
FROM mart WHERE is_icp_fit"""

ENRICH_LEADS = ENRICHED_LEADS + "\nSELECT * FROM enriched"

SCORING_INPUT = f"""WITH {CURRENT_LEADS}
SELECT id::VARCHAR AS lead_id, name, company AS company_name, industry,
       coalesce(job_title, 'Unknown') AS job_title, coalesce(deal_stage, 'Prospecting') AS deal_stage,
       coalesce(lead_source, 'Unknown') AS lead_source,
       (DATE '2027-01-01' - last_activity_days) AS last_activity_date,
       coalesce(notes, '') AS notes, coalesce(email, '') AS email, coalesce(phone, '') AS phone,
       coalesce(lower(trim(has_budget)) = 'true', false) AS has_budget,
       coalesce(lower(trim(in_buying_stage)) = 'true', false) AS in_buying_stage,
       employee_count, annual_revenue, country, num_website_visits, num_emails_opened,
       num_demo_requests, try_strptime(created_date, '%Y-%m-%d')::DATE AS created_date
FROM current_leads"""

LEAD_STATS = f"""WITH {CURRENT_LEADS}
SELECT count(*) AS total_leads,
       count(*) FILTER (WHERE coalesce(lower(trim(has_budget)) = 'true', false)) AS has_budget,
       count(*) FILTER (WHERE coalesce(lower(trim(in_buying_stage)) = 'true', false)) AS in_buying_stage,
       round(avg(last_activity_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_inactive
FROM current_leads"""

LEAD_BREAKDOWN = f"""WITH {CURRENT_LEADS},
base AS (SELECT industry, deal_stage, num_demo_requests,
                coalesce(lower(trim(has_budget)) = 'true', false) AS b FROM current_leads)
SELECT 'industry' AS dimension, industry AS value, count(*) AS leads, count(*) FILTER (WHERE b) AS with_budget,
       coalesce(sum(num_demo_requests), 0)::BIGINT AS demo_requests FROM base GROUP BY industry
UNION ALL
SELECT 'deal_stage', deal_stage, count(*), count(*) FILTER (WHERE b),
       coalesce(sum(num_demo_requests), 0)::BIGINT FROM base GROUP BY deal_stage
UNION ALL
SELECT 'all', NULL, count(*), count(*) FILTER (WHERE b), coalesce(sum(num_demo_requests), 0)::BIGINT FROM base"""

LEAD_TEMPERATURE = f"""WITH {CURRENT_LEADS}
SELECT id AS lead_id, last_activity_days AS days,
       CASE WHEN last_activity_days <= 7 THEN 'hot' WHEN last_activity_days <= 30 THEN 'warm'
            WHEN last_activity_days <= 90 THEN 'cool' ELSE 'cold' END AS lead_temperature
FROM current_leads"""

PREVIEW_LEADS = f"""WITH {CURRENT_LEADS}
SELECT id, name, company, industry, last_activity_days, has_budget, in_buying_stage
FROM current_leads ORDER BY id LIMIT 5"""

RECENT_LEADS = f"""WITH {CURRENT_LEADS},
r AS (SELECT id AS lead_id, name, company, deal_stage,
             try_strptime(created_date, '%Y-%m-%d')::DATE AS created FROM current_leads)
SELECT row_number() OVER (ORDER BY created DESC NULLS LAST, lead_id)::INTEGER AS rank, *
FROM r ORDER BY rank LIMIT 50"""

TRANSCRIPT_LEAD_IDS = """
SELECT file_name,
       coalesce(CASE WHEN regexp_matches(split_part(split_part(file_name, '_', 2), '.', 1), '^[0-9]+$')
                     THEN try_cast(split_part(split_part(file_name, '_', 2), '.', 1) AS BIGINT) END, 0) AS lead_id
FROM call_transcripts"""

SCORE_STORE = """store AS (
  SELECT * FROM score_writes
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY write_seq DESC) = 1)"""

SCORE_SUMMARY = f"""WITH {SCORE_STORE}
SELECT count(*) AS total_leads, round(avg(final_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_score,
       count(*) FILTER (WHERE tier = 'Hot') AS hot_count,
       count(*) FILTER (WHERE tier = 'Warm') AS warm_count,
       count(*) FILTER (WHERE tier = 'Cold') AS cold_count,
       max(scored_at) AS last_scored_at
FROM store"""

HOT_LEADS = f"""WITH {SCORE_STORE}
SELECT row_number() OVER (ORDER BY final_score DESC, lead_id)::INTEGER AS rank, lead_id,
       company_name, final_score, tier, scored_at
FROM store WHERE final_score >= 70"""

TOP_SCORES = f"""WITH {SCORE_STORE}
SELECT row_number() OVER (ORDER BY final_score DESC, lead_id)::INTEGER AS rank, lead_id,
       company_name, final_score, tier, scored_at
FROM store WHERE final_score >= 0 ORDER BY rank LIMIT 50"""

SCORE_TIER = f"""WITH {SCORE_STORE}
SELECT lead_id, final_score,
       CASE WHEN final_score IS NULL THEN NULL WHEN final_score >= 70 THEN 'Hot'
            WHEN final_score >= 40 THEN 'Warm' ELSE 'Cold' END AS final_tier,
       tier AS stored_tier
FROM store"""

DAILY_SCORE_TRENDS = """
SELECT (scored_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS writes, count(DISTINCT lead_id) AS leads,
       avg(llm_score) AS mean_llm_score, avg(final_score) AS mean_final_score,
       count(*) FILTER (WHERE tier = 'Error') AS errors, count(*) FILTER (WHERE tier = 'Hot') AS hot,
       count(*) FILTER (WHERE tier = 'Warm') AS warm, count(*) FILTER (WHERE tier = 'Cold') AS cold
FROM score_writes GROUP BY 1"""

ROUTING_INPUT = f"""WITH {SCORE_STORE}
SELECT lead_id, company_name, final_score AS score, coalesce(reasoning, '') AS rep_notes
FROM store WHERE final_score >= 0"""

ROUTE_BY_SCORE = "WITH ri AS (" + ROUTING_INPUT + """)
SELECT lead_id, score,
       CASE WHEN score >= 80 THEN 'high' WHEN score >= 55 THEN 'medium' ELSE 'low' END AS priority,
       CASE WHEN score >= 80 THEN 'immediate' WHEN score >= 55 THEN 'within_48h' ELSE 'nurture' END AS urgency,
       CASE WHEN score >= 80 THEN 'senior_rep' WHEN score >= 55 THEN 'mid_rep' ELSE 'sdr' END AS rep_tier
FROM ri"""

CRM_STAGE = f"""WITH {SCORE_STORE}
SELECT lead_id, final_score,
       CASE WHEN final_score >= 80 THEN 'SQL — Sales Qualified Lead'
            WHEN final_score >= 60 THEN 'MQL — Marketing Qualified Lead'
            WHEN final_score >= 40 THEN 'Prospect' ELSE 'Lead' END AS stage
FROM store"""

LOOKUP_SCORES = f"""WITH {SCORE_STORE}
SELECT lead_id, company_name, final_score, tier, reasoning, scored_at FROM store
WHERE lead_id IN (SELECT lead_id FROM model_replies WHERE task = 'route')"""

LOOKUP_LEADS = "WITH mart AS (" + LEAD_MART + """)
SELECT lead_id, lead_name, company_name, engagement_score, lead_temperature, is_icp_fit,
       lead_created_date
FROM mart WHERE lead_id::VARCHAR IN (SELECT lead_id FROM score_writes)"""

STALE_HOT_LEADS = """
WITH stored AS (SELECT arg_max(struct_pack(t := tier, f := final_score, s := scored_at), write_seq) AS w, lead_id
                FROM score_writes GROUP BY lead_id),
     leads AS (SELECT * FROM crm_leads QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1)
SELECT lead_id, name, company, lower(trim(email)) AS email, phone, deal_stage,
       last_activity_days AS days_inactive, w.f AS final_score, w.s AS scored_at
FROM leads JOIN stored ON lead_id = CAST(id AS VARCHAR)
WHERE last_activity_days > 30 AND w.t = 'Hot'
"""

LEAD_SCORE_HISTORY = """
WITH scorings AS (
    SELECT *, from_json(rules_fired, '["VARCHAR"]') AS rules FROM score_writes),
     pairs AS (
    SELECT *, lag(write_seq) OVER w AS p_seq, lag(scored_at) OVER w AS prev_scored_at,
           lag(final_score) OVER w AS prev_final_score, lag(llm_score) OVER w AS p_llm,
           lag(tier) OVER w AS prev_tier, lag(rules) OVER w AS p_rules
    FROM scorings WINDOW w AS (PARTITION BY lead_id ORDER BY write_seq))
SELECT lead_id, write_seq, scored_at, prev_scored_at, prev_final_score, final_score,
       final_score - prev_final_score AS score_change, llm_score - p_llm AS llm_change, prev_tier, tier,
       tier IS DISTINCT FROM prev_tier AS tier_changed,
       list_sort(list_distinct(list_filter(rules, lambda r: NOT list_contains(p_rules, r)))) AS rules_added,
       list_sort(list_distinct(list_filter(p_rules, lambda r: NOT list_contains(rules, r)))) AS rules_dropped, reasoning
FROM pairs WHERE p_seq IS NOT NULL
"""

ORACLE_SQL = {
    "stale_hot_leads": STALE_HOT_LEADS,
    "lead_score_history": LEAD_SCORE_HISTORY,
    "build_lead_mart": LEAD_MART,
    "icp_fit_leads": ICP_FIT_LEADS,
    "enrich_leads": ENRICH_LEADS,
    "build_scoring_input": SCORING_INPUT,
    "lead_stats": LEAD_STATS,
    "lead_breakdown": LEAD_BREAKDOWN,
    "lead_temperature": LEAD_TEMPERATURE,
    "preview_leads": PREVIEW_LEADS,
    "recent_leads": RECENT_LEADS,
    "transcript_lead_ids": TRANSCRIPT_LEAD_IDS,
    "score_summary": SCORE_SUMMARY,
    "hot_leads": HOT_LEADS,
    "top_scores": TOP_SCORES,
    "score_tier": SCORE_TIER,
    "daily_score_trends": DAILY_SCORE_TRENDS,
    "routing_input": ROUTING_INPUT,
    "route_by_score": ROUTE_BY_SCORE,
    "crm_stage": CRM_STAGE,
    "lookup_scores": LOOKUP_SCORES,
    "lookup_leads": LOOKUP_LEADS,
}
