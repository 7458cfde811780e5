"""Model steps: prompts in, replies out, one call per row, batched per task.

A model is any ``list[str] -> list[str]`` callable built by a caller-supplied
factory. The factory runs once per task inside ``mapInPandas``; prompts go in
batches, and a failing batch is retried row by row, so one bad row gets an
error and the others keep their replies. Without a model, stand-ins that answer a
prompt by simple rules take its place (useful offline and in tests; they measure
nothing about real model quality).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import sanitize
from leadflow.operators.routing import base_route, URGENCY_KEYWORDS
from leadflow.session import stored
from leadflow.sources.store import TableStore

ModelFactory = Callable[[], Callable[[list[str]], list[str]]]

SCORING_INSTRUCTIONS = (
    "You help a sales team decide whom to call first. Read what is known about one lead and say how "
    "likely a purchase is.\n"
    "Answer with a JSON object and nothing else. Its fields are score (a whole number, 0 for no interest "
    "and 100 for ready to sign), tier (Hot, Warm or Cold), reasoning (why, in a few words) and top_signals "
    "(a list of short phrases).")


def call_model(prompts: DataFrame, factory: ModelFactory, key: str = "lead_id",
               prompt_col: str = "prompt", batch: int = 16) -> DataFrame:
    """Adds ``reply`` (stripped) and ``error`` per row by calling the model."""
    def run(parts):
        model = factory()
        for pdf in parts:
            texts = pdf[prompt_col].fillna("").tolist()
            replies, errors = [], []
            for i in range(0, len(texts), batch):
                chunk = texts[i:i + batch]
                try:
                    out = [None if r is None else str(r).strip() for r in model(chunk)]
                    replies.extend(out)
                    errors.extend([None] * len(out))
                except Exception:
                    for text in chunk:
                        try:
                            replies.append(str(model([text])[0]).strip())
                            errors.append(None)
                        except Exception as exc:
                            replies.append(None)
                            errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf[[key]].assign(reply=replies, error=errors)
    return prompts.select(key, prompt_col).mapInPandas(
        run, f"{key} string, reply string, error string")


def call_for_new_prompts(prompts: DataFrame, factory: ModelFactory, store: TableStore, model: str, tries: int = 3,
                         batch: int = 16, name: str = "model_answers") -> DataFrame:
    """As :func:`call_model`, but pays only for prompts that ``model`` has not answered yet.

    Answers stay in the table ``name`` of ``store``, by a hash of model and prompt, so that later runs find them.
    A prompt without one is sent up to ``tries`` times; a model fails by raising an error or by answering
    None for single prompts. Failures are not kept. ``calls`` tells how often each row's prompt was sent.
    """
    keyed = stored(prompts.select("lead_id", "prompt", F.sha2(F.concat(F.lit(model + "\n"), "prompt"), 256).alias("prompt_key")))
    new = keyed.dropDuplicates(["prompt_key"])
    if store.exists(name):
        new = new.join(store.read(name).select("prompt_key"), "prompt_key", "left_anti")

    def attempt(ask, texts: list[str]) -> list[tuple[str | None, str | None]]:
        try:
            return [(None, "no answer") if r is None else (str(r).strip(), None) for r in ask(texts)]
        except Exception as error:
            if len(texts) == 1:
                return [(None, f"{type(error).__name__}: {error}")]
            return [attempt(ask, [text])[0] for text in texts]

    def run(parts):
        ask = factory()
        for rows in parts:
            texts, found, calls = rows.prompt.tolist(), [(None, None)] * len(rows), [0] * len(rows)
            for start in range(0, len(texts), batch):
                open_ = list(range(start, min(start + batch, len(texts))))
                for _ in range(tries):
                    for i, outcome in zip(open_, attempt(ask, [texts[i] for i in open_])):
                        found[i], calls[i] = outcome, calls[i] + 1
                    open_ = [i for i in open_ if found[i][0] is None]
                    if not open_:
                        break
            yield rows[["prompt_key"]].assign(reply=[r for r, _ in found], error=[e for _, e in found], calls=calls)

    asked = stored(new.select("prompt_key", "prompt").mapInPandas(run, "prompt_key string, reply string, error string, calls int"))
    store.upsert(asked.where("reply is not null").select("prompt_key", F.lit(model).alias("model"), "reply"), name, "prompt_key")
    return (keyed.join(store.read(name).select("prompt_key", "reply"), "prompt_key", "left")
            .join(asked.select("prompt_key", "error", "calls"), "prompt_key", "left")
            .select("lead_id", "reply", "error", F.coalesce("calls", F.lit(0)).alias("calls")))


# A store of answers, and the name of the model whose answers count.
Answers = tuple[TableStore, str]


def _ask(prompts: DataFrame, factory: ModelFactory, answers: Answers | None) -> DataFrame:
    return call_for_new_prompts(prompts, factory, *answers).drop("calls") if answers else call_model(prompts, factory)


def _na(c: Column, default: str = "—") -> Column:
    return F.coalesce(c.cast("string"), F.lit(default))


def crm_block() -> Column:
    """Nine ``  label: value`` lines describing a scoring-input row."""
    rows = [("Lead ID", _na(F.col("lead_id"))), ("Company", _na(F.col("company_name"))),
            ("Industry", _na(F.col("industry"))),
            ("Company size", _na(F.col("employee_count"))),
            ("Contact role", _na(F.col("job_title"))), ("Deal stage", _na(F.col("deal_stage"))),
            ("Last activity", _na(F.date_format("last_activity_date", "yyyy-MM-dd"))),
            ("Lead source", _na(F.col("lead_source"))), ("Notes", _na(F.col("notes"), "None"))]
    return F.concat_ws("\n", *[F.concat(F.lit(f"  {k}: "), v) for k, v in rows])


def scoring_prompts(leads: DataFrame, context: DataFrame) -> DataFrame:
    """Each lead's prompt: instructions, the CRM block and its retrieved context."""
    block = crm_block()
    joined = leads.join(context, "lead_id", "left")
    return joined.select(
        "lead_id", block.alias("crm_block"), "context",
        F.concat(F.lit(SCORING_INSTRUCTIONS), F.lit("\n\nWhat the sales system holds:\n"), block,
                 F.lit("\n\nWhat was said and written:\n"), F.col("context")).alias("prompt"))


BUYING_WORDS = ["approved", "budget", "contract", "demo", "pilot", "pricing", "proposal", "timeline"]
DOUBT_WORDS = ["competitor", "freeze", "no budget", "not interested", "postponed", "unsubscribe"]


def stand_in_judge() -> Callable[[list[str]], list[str]]:
    """Scores a lead by the buying and doubting words in what its prompt says about it."""
    def judge(prompt: str) -> str:
        known = prompt.removeprefix(SCORING_INSTRUCTIONS).lower()
        signals = [w for w in BUYING_WORDS if w in known]
        doubts = [w for w in DOUBT_WORDS if w in known]
        score = max(0, min(100, 30 + 10 * len(signals) - 15 * len(doubts)))
        tier = "Hot" if score >= 70 else "Warm" if score >= 40 else "Cold"
        reasoning = f"{len(signals)} buying and {len(doubts)} doubting words (stand-in judge)"
        return json.dumps({"score": score, "tier": tier, "reasoning": reasoning, "top_signals": signals})
    return lambda prompts: [judge(p) for p in prompts]


def judge_leads(prompts: DataFrame, factory: ModelFactory | None = None, answers: Answers | None = None) -> DataFrame:
    """One reply (or error) per lead from the scoring model."""
    return _ask(prompts, factory or stand_in_judge, answers)


def analyst_prompts(inputs: DataFrame, context: DataFrame) -> DataFrame:
    """Analyst step input: id, score, sanitised company and notes, and context."""
    joined = inputs.join(context, "lead_id", "left")
    prompt = F.concat(
        F.lit("Summarise this lead in two or three plain sentences for a sales manager.\n"),
        F.lit("Lead: "), F.col("lead_id"), F.lit("\nScore: "), F.col("score").cast("string"),
        F.lit("\nCompany: "), sanitize(F.col("company_name")),
        F.lit("\nNotes: "), sanitize(F.col("rep_notes"), drop_backslash=True),
        F.lit("\nContext:\n"), F.coalesce("context", F.lit("")))
    return joined.select("lead_id", "score", "rep_notes", "context", prompt.alias("prompt"))


def stand_in_analyst() -> Callable[[list[str]], list[str]]:
    """Answers with the notes in a prompt and the first text of its context."""
    def summarize(prompt: str) -> str:
        notes, _, context = prompt.partition("\nNotes: ")[2].partition("\nContext:\n")
        return f"{notes} {context.partition('\n---\n')[0]}"
    return lambda prompts: [summarize(p) for p in prompts]


def summarize_leads(prompts: DataFrame, factory: ModelFactory | None = None, answers: Answers | None = None) -> DataFrame:
    """A short summary per lead."""
    return _ask(prompts, factory or stand_in_analyst, answers).withColumnRenamed("reply", "summary")


def stand_in_strategist() -> Callable[[list[str]], list[str]]:
    """Takes the urgent route if the summary has an urgent word, else the one for the score."""
    def decide(prompt: str) -> str:
        facts, _, summary = prompt.partition("\nSummary: ")
        lead, by_score, urgent = (json.loads(line.partition(": ")[2]) for line in facts.split("\n")[-3:])
        is_urgent = any(word in summary.lower() for word in URGENCY_KEYWORDS)
        reason = f"{'Urgent words in the summary' if is_urgent else 'Routed by score'}; score {lead.get('score')}"
        return json.dumps(lead | (urgent if is_urgent else by_score) | {"reason": reason})
    return lambda prompts: [decide(p) for p in prompts]


def decide_routes(summaries: DataFrame, inputs: DataFrame,
                  factory: ModelFactory | None = None, answers: Answers | None = None) -> DataFrame:
    """A routing reply per lead, from its summary and the route that its score suggests."""
    joined = summaries.join(inputs.select("lead_id", "company_name", "score"), "lead_id")
    prompt = F.concat(
        F.lit("Choose priority (high|medium|low), urgency (immediate|within_48h|nurture), "
              "rep_tier (senior_rep|mid_rep|sdr) and a reason for this lead. Reply as JSON "
              "with lead_id, company_name, score, priority, urgency, rep_tier, reason.\n"),
        F.lit("Lead: "), F.to_json(F.struct("lead_id", "company_name", "score")),
        F.lit("\nRoute by score: "), F.to_json(base_route(F.col("score"))),
        F.lit("\nRoute if urgent: "), F.to_json(base_route(F.lit(100))),
        F.lit("\nSummary: "), F.coalesce("summary", F.lit("")))
    out = _ask(joined.select("lead_id", prompt.alias("prompt")), factory or stand_in_strategist, answers)
    return out.withColumnRenamed("reply", "reply_text")
