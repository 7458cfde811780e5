"""Conversation repair against a search over all edits. The damaged turns are made up for the test."""

import random
from hashlib import sha256
from heapq import heappop, heappush

from pyspark.sql import functions as F

from leadflow.llm.repair import digest_repaired, plan_repairs, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\f\r"


def _search(turns):
    """The cheapest edits and what they leave, tried in order of cost, then of letters."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, kept = heappop(waiting)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, kept
        new = "a" if state == "u" else "u"
        role = {"u": "user", "a": "assistant"}[new]
        heappush(waiting, (cost + 2, audit + "I", i, new, (*kept, (role, ""))))
        if i < len(turns):
            fault, own, text = turns[i]
            heappush(waiting, (cost + 3, audit + "D", i + 1, state, kept))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                heappush(waiting, (cost + 2 + extra, audit + "R", i + 1, new, (*kept, (role, text))))
                if own and own[0] in NEXT[state]:
                    heappush(waiting, (cost + extra, audit + "K", i + 1, own[0], (*kept, (own, text))))


def _expected(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, marked = set(), []
    for _, role, text in turns:
        end = text.strip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((fault, role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, kept = _search(marked)
    counts = [sum(f == kind for f, _, _ in marked) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit), kept


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Well", " \n", "", None, "Why? \t", "é", "A.", "B?", "C!", "D."]
    said = {c: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "assistant", "system", "tool", None]),
                 rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(150)}
    said[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    said[900] = [(i, "user" if i % 2 else "assistant", f"Turn {i}{'.' if i % 7 else ''}") for i in range(100)] * 2
    rows = [(c, *turn) for c, turns in said.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("cost", F.lit("x"))
    want = {c: _expected(t) for c, t in said.items()}
    hashes = {c: sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest() for c, (_, kept) in want.items() if kept}
    for length in (4, 1024):  # short stretches, so that conversations are put together from several
        plans = plan_repairs(turns.repartition(3), length).cache()
        assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {c: w for c, (w, _) in want.items()}
    repaired = repair_conversations(turns, plans)
    assert {r.conv_id: r.sha256 for r in digest_repaired(repaired).collect()} == hashes
    assert repaired.where("conv_id is null").count() == 2


def test_no_turns_need_no_repair(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    plans = plan_repairs(none)
    assert plans.count() == 0 and repair_conversations(none, plans).count() == 0
