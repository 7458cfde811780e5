"""Values that are rare but possible: huge numbers, nested scores, numbers as they were typed. All made up."""

import json

import pytest
from pyspark.sql import functions as F

from leadflow.operators import leads as LD

WRITES = "lead_id string, company_name string, final_score int, write_seq long"
REPLIES = ("reply_id long, lead_id string, task string, model string, requested_at timestamp, latency_ms int, "
           "reply_text string, error string")


def _replies(spark, task, texts):
    rows = [(i, str(i), task, "m", None, 1, text, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, REPLIES).withColumn("requested_at", F.current_timestamp())


def _decision(score, lead='"77"'):
    return (f'{{"lead_id": {lead}, "company_name": "A", "score": {score}, "priority": "high", "urgency": "immediate", '
            f'"rep_tier": "sdr", "reason": "say \\"score\\": 5"}}')


def test_a_huge_count_gives_full_engagement(spark):
    columns = ["num_demo_requests", "num_emails_opened", "num_website_visits", "last_activity_days"]
    rows = spark.createDataFrame([(1, 200_000_000, 2**31 - 1, 2**31 - 1, 3), (2, 1, 1, 1, 40)], "id long, " + ", ".join(f"{c} int" for c in columns))
    got = {r[0]: r.engagement_score for r in LD.engagement_view(rows).collect()}
    assert {str(k): v for k, v in got.items()} == {"1": 100, "2": 28}
