"""The cheapest repair of damaged conversations.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in alternation. Each turn of a damaged one is kept, given another role or deleted, and
turns can be inserted, at a cost for each edit.

A turn acts as a small matrix: for each pair of states before and after it, the lowest cost and
the edits that achieve it. Matrices multiply in the (min, +) sense, so stretches of turns
have matrices too. Stretches recur in many conversations: a grammar made by repeatedly
replacing the most frequent pair of neighbours names them, and each name's matrix is
computed once, from those of its two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.text import column
from leadflow.session import stored

# What the repaired conversation ends with so far: nothing, or the initial of the last role.
STATES = ["", "s", "u", "a"]
ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ["", "a"]
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# The edits of a stretch are a rope: a string, or a pair of ropes that follow each other.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def _letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += [part[1], part[0]]


def _better(one: tuple[int, Rope], other: tuple[int, Rope] | None) -> bool:
    """Cheaper, or as cheap and earlier in ASCII order."""
    if other is None or one[0] != other[0]:
        return other is None or one[0] < other[0]
    for a, b in zip_longest(_letters(one[1]), _letters(other[1]), fillvalue=""):
        if a != b:
            return a < b
    return False


def _insertions() -> Matrix:
    """The fewest insertions that lead from each state to each other one."""
    found: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for n in (1, 2):
        for row in found:
            for i, here in enumerate(list(row)):
                if here and here[0] == (n - 1) * INSERT:
                    for role in "ua":
                        if role in ALLOWED[STATES[i]] and row[STATES.index(role)] is None:
                            row[STATES.index(role)] = (n * INSERT, "I" * n)
    return found


INSERTIONS = _insertions()


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """The best way through both stretches for each pair of outer states."""
    out: Matrix = [[None] * 4 for _ in left]
    for i, row in enumerate(left):
        for j, first in enumerate(row):
            for k, second in enumerate(right[j]) if first else ():
                if second:
                    way = (first[0] + second[0], (first[1], second[1]))
                    if _better(way, out[i][k]):
                        out[i][k] = way
    return out


def turn_matrix(symbol: str) -> Matrix:
    """What can be done at a turn: any insertions, then one edit of the turn.

    ``symbol`` is ``x`` for a turn that must go, else the initial of its role (``o`` for any that
    fits nowhere), as a capital letter if the text is cut off.
    """
    extra, role = (TRUNCATED if symbol.isupper() else 0), symbol.lower()
    edit: Matrix = [[None] * 4 for _ in STATES]
    for i, state in enumerate(STATES):
        edit[i][i] = (DELETE, "D")
        for new in ALLOWED[state] if symbol != "x" else "":
            cost, name = (extra, "K") if new == role else (REROLE + extra, "R")
            if (name == "K" or new in ROLES) and _better((cost, name), edit[i][STATES.index(new)]):
                edit[i][STATES.index(new)] = (cost, name)
    return multiply(INSERTIONS, edit)


def evaluate(stretches: list[str], min_uses: int = 3) -> list[Matrix]:
    """The matrix of each stretch of turns, by way of a grammar that all of them share.

    The most frequent pair of neighbours gets a name of its own, again and again, while a
    pair occurs ``min_uses`` times.
    """
    distinct = sorted(set(stretches))
    letters = sorted(set("".join(distinct)))
    matrices = [turn_matrix(x) for x in letters]
    code = {x: i for i, x in enumerate(letters)} | {"\n": -1}
    line = np.array([code[x] for stretch in distinct for x in stretch + "\n"], np.int64)
    while len(line) > 1:
        keys = line[:-1] * (len(matrices) + 1) + line[1:]
        keys[(line[:-1] < 0) | (line[1:] < 0)] = -1
        found, uses = np.unique(keys[keys >= 0], return_counts=True)
        if not len(found) or uses.max() < min_uses:
            break
        pair = found[uses.argmax()]
        a, b = divmod(int(pair), len(matrices) + 1)
        at = np.flatnonzero(keys == pair)
        if a == b:  # in a run of equal names, every other pair
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        line[at] = len(matrices)
        line = np.delete(line, at + 1)
        matrices.append(multiply(matrices[a], matrices[b]))
    results, matrix = [], None
    for name in line.tolist():
        if name < 0:
            results.append(matrix)
            matrix = None
        else:
            matrix = matrices[name] if matrix is None else multiply(matrix, matrices[name])
    known = dict(zip(distinct, results))
    return [known[x] for x in stretches]


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns under fixed names, with what tells their texts apart and orders those of one turn number."""
    rows = turns.select(column(turns, "conv_id").alias("conv_id"), column(turns, "turn").cast("long").alias("turn"),
                        *[F.coalesce(column(turns, c), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.withColumns({"head": F.substring("text", 1, 64), "digest": F.md5("text")})


def _stretches(keyed: DataFrame, length: int) -> DataFrame:
    """Conversations in stretches of at most about ``length`` turns, as symbols, with their faults counted.

    Copies of a turn are counted before anything is shuffled. Stretches are built from turn
    numbers, so that the turns of a long conversation are spread over tasks.
    """
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    text_key = ["conv_id", "role", "digest"]
    rows = keyed.select(*text_key, "turn", "head", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut_off"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    seen = rows.groupBy(*[F.col(c).alias(f"seen_{c}") for c in text_key]).agg(F.min(F.struct("turn"))["turn"].alias("first"))
    same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in text_key]
    rows = rows.join(seen, same[0] & same[1] & same[2]).withColumn("part", F.floor(F.col("turn") / length))
    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "head", "digest")
    initial = F.substring("role", 1, 1)
    repeated = ~F.col("turn").eqNullSafe(F.col("first"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = rows.select(
        "conv_id", "part", "turn", "copies", "blank", initial.alias("initial"), F.row_number().over(in_order).alias("place"),
        F.lag(initial).over(in_order).alias("before"), F.lag("turn").over(in_order).alias("turn_before"),
        F.when(F.col("blank"), 0).when(repeated, F.col("copies")).otherwise(F.col("copies") - 1).alias("duplicates"),
        (~F.col("blank") & ~repeated & F.col("cut_off")).alias("truncated"),
        F.when(F.col("blank") | repeated, "x").when(F.col("cut_off"), F.upper(letter)).otherwise(letter).alias("symbol"))
    illegal = F.col("copies") - 1 + F.when(_fits("before"), 0).otherwise(1)
    symbols = F.concat("symbol", F.repeat(F.lit("x"), (F.col("copies") - 1).cast("int")))
    return rows.groupBy("conv_id", "part", F.floor(F.col("place") / length).alias("piece")).agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("turns"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"), F.sum("duplicates").alias("duplicate"),
        F.count_if("truncated").alias("truncated"), F.sum(illegal).alias("illegal"),
        F.min_by("initial", "place").alias("initial"), F.max_by("initial", "place").alias("last_initial"),
        F.min("place").alias("place"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", symbols.alias("symbol")))),
                                 lambda x: x["symbol"]), "").alias("symbols"))


def _fits(before: str) -> Column:
    """Whether a turn may follow one whose role has the initial ``before``; the first of a stretch may."""
    return F.col(before).isNull() | F.concat(before, "initial").isin("su", "ua", "au")


WAYS = "array<struct<cost:int,edits:string>>"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix of each stretch, row by row."""
    kind = pa.list_(pa.struct([("cost", pa.int32()), ("edits", pa.string())]))
    for batch in batches:
        ways = [[way and {"cost": way[0], "edits": "".join(_letters(way[1]))} for row in matrix for way in row]
                for matrix in evaluate(batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ways, kind)], ["conv_id", "part", "piece", "ways"])


def _starts(ids: pa.Array, previous: object) -> list[bool]:
    """Whether each row begins another conversation."""
    values = ids.to_pylist()
    return [a != b for a, b in zip([previous, *values], values)]


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each conversation, from its stretches in order."""
    def finished(matrix: Matrix) -> tuple[int, str]:
        closed = multiply(matrix, INSERTIONS)[0]
        best = None
        for state in COMPLETE:
            way = closed[STATES.index(state)]
            if way and _better(way, best):
                best = way
        return best[0], "".join(_letters(best[1]))

    current, so_far = object(), None
    for batch in batches:
        done = []
        for new, conv_id, ways in zip(_starts(batch.column(0), current), batch.column(0).to_pylist(), batch.column(3).to_pylist()):
            if new and so_far:
                done.append((current, *finished(so_far)))
            flat = [way and (way["cost"], way["edits"]) for way in ways]
            matrix = [flat[i:i + 4] for i in range(0, 16, 4)]
            so_far = matrix[:1] if new else multiply(so_far, matrix)
            current = conv_id
        kind = batch.schema.field(0).type
        yield _plans(done, kind)
    if so_far:
        yield _plans([(current, *finished(so_far))], kind)


def _plans(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, costs, edits = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
                                      ["conv_id", "cost", "audit"])


def plan_repairs(turns: DataFrame, length: int = 1024) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other columns are ignored.
    Turns are in order of ``turn``, equal ones by role and text, null first. Null roles and texts
    are empty. Turns without a ``conv_id`` are one conversation; no turns, no rows.

    The first fault of a turn counts: it is ``blank``, a ``duplicate`` of an earlier turn's role
    and text, or ``truncated``, as it does not end in ``.``, ``!`` or ``?``. ``gaps`` are missing turn
    numbers, ``illegal`` the neighbours whose roles cannot follow each other. Blank and duplicate turns
    are deleted. ``audit`` has a letter for each edit in order: Delete, Insert, Keep, Rerole;
    of equally cheap repairs it is the first in ASCII order.
    """
    keyed = _keyed(turns)
    stretches = stored(_stretches(keyed, length))
    kind = keyed.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "part", "piece"]
    solved = stretches.select(*order, "symbols").mapInArrow(_solve, f"conv_id {kind}, part long, piece long, ways {WAYS}")
    plans = (solved.repartition("conv_id").sortWithinPartitions(*order)
             .mapInArrow(_join_stretches, f"conv_id {kind}, cost long, audit string"))
    # The first turn of a part has no neighbour there: it is held against the last one of the part before.
    parts = Window.partitionBy("conv_id").orderBy("part", "piece")
    outer = F.when((F.col("place") == 1) & ~_fits("before"), 1).otherwise(0)
    counts = stretches.withColumn("before", F.lag("last_initial").over(parts)).groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.sum(F.col("illegal") + outer).alias("illegal"))
    return plans.join(counts, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carries out the edits. The plan of each conversation comes before its turns."""
    current, edits, at, place, state = None, "", 0, 0, ""

    def insertions() -> Iterator[tuple]:
        nonlocal at, place, state
        while edits[at:at + 1] == "I":
            state = "a" if state == "u" else "u"
            yield current, place, ROLES[state], "", "I"
            at, place = at + 1, place + 1

    for batch in batches:
        out = []
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                current, edits, at, place, state = conv_id, audit, 0, 0, ""
            else:
                edit, at = edits[at], at + 1
                if edit == "R":
                    role = ROLES["a" if state == "u" else "u"]
                if edit != "D":
                    out.append((conv_id, place, role, text, edit))
                    place, state = place + 1, role[:1]
            out += insertions()
        columns = list(zip(*out)) or [()] * 5
        kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["conv_id", "place", "role", "text", "edit"])


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, by the result of :func:`plan_repairs` for the same ``turns``.

    Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (I, K or R). All turns of a
    conversation are in one partition, in order. A conversation of which nothing is left has no rows.
    """
    keyed = _keyed(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "head", "digest")
    heads = plans.select("conv_id", "audit")
    rows = heads.unionByName(keyed, allowMissingColumns=True)
    kind = keyed.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "head", "digest")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_apply, f"conv_id {kind}, place long, role string, text string, edit string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, running = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if place == 0:
                if running:
                    done.append((current, running.hexdigest()))
                current, running = conv_id, sha256()
            running.update(f"{'\n' if place else ''}{role}:{text}".encode())
        kind = batch.schema.field(0).type
        yield _hashes(done, kind)
    if running:
        yield _hashes([(current, running.hexdigest())], kind)


def _hashes(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, hashes = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "sha256"])


def digest_repaired(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation: ``role:text`` for each turn, with line breaks between.

    Takes the result of :func:`repair_conversations` as it is, in its order.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digest, f"conv_id {kind}, sha256 string")
