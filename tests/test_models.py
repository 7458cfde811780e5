"""Model steps: each prompt is answered once, and a failing row stays apart."""

import json

from leadflow.operators import models as M


def _replies(df):
    return {r.lead_id: (r.reply, r.error) for r in df.collect()}


def test_one_call_per_lead_and_a_failing_row_keeps_the_others(spark, tmp_path):
    prompts = spark.createDataFrame([(str(i), f"prompt {i}") for i in range(40)], "lead_id string, prompt string")
    log = str(tmp_path / "calls")

    def factory():
        def model(texts):
            if "prompt 7" in texts:
                raise ValueError("refused")
            with open(log, "a") as file:
                file.writelines(t + "\n" for t in texts)
            return [t.upper() + " " for t in texts]
        return model

    got = _replies(M.call_model(prompts, factory))
    assert got.pop("7") == (None, "ValueError: refused")
    assert got == {str(i): (f"PROMPT {i}", None) for i in range(40) if i != 7}
    with open(log) as file:
        assert sorted(file.read().split("\n")[:-1]) == sorted(f"prompt {i}" for i in range(40) if i != 7)


def test_judge_reads_the_prompt(spark):
    """Invented notes: the reply follows what they say."""
    texts = {"1": "the budget is approved, send a contract and a proposal", "2": "not interested, they chose a competitor"}
    prompts = spark.createDataFrame([(k, M.SCORING_INSTRUCTIONS + v) for k, v in texts.items()],
                                    "lead_id string, prompt string")
    got = {k: json.loads(reply) for k, (reply, _) in _replies(M.judge_leads(prompts)).items()}
    assert (got["1"]["score"], got["1"]["tier"]) == (70, "Hot")
    assert got["1"]["top_signals"] == ["approved", "budget", "contract", "proposal"]
    assert (got["2"]["score"], got["2"]["tier"]) == (0, "Cold")


def test_route_follows_the_summary_and_the_score(spark):
    summaries = spark.createDataFrame([("1", "Calm."), ("2", f"They are {M.URGENCY_KEYWORDS[0]}"), ("3", None)],
                                      "lead_id string, summary string")
    inputs = spark.createDataFrame([("1", "Ash", 20), ("2", "Birch", 20), ("3", None, 95)],
                                   "lead_id string, company_name string, score int")
    got = {r.lead_id: json.loads(r.reply_text) for r in M.decide_routes(summaries, inputs).collect()}
    assert got["1"]["priority"] == "low" and got["1"]["company_name"] == "Ash"
    assert got["2"]["priority"] == got["3"]["priority"] == "high"
