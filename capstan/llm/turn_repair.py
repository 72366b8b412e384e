"""Repairing the structure of conversations.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system
turn, then user and assistant in turn.  Faulty turns are blank, repeat an
earlier turn, or end without a full stop.  The cheapest edits that make a
conversation sound are found by a dynamic program over four states: nothing yet,
or the last turn was the system's, the user's or the assistant's.

Turns with the same role and fault act alike, so equal neighbours form a run.
The cost of a run is a power of its one-turn transition in min-plus algebra,
put together from cached binary powers.  A run's edits are unrolled by halves,
which are cached as well.

Edits: K keeps a turn, R gives it the role of user or assistant, D deletes it,
I inserts an empty turn.  Among equally cheap repairs, the one whose letters come
first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.digests import key_runs

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; the last is that of leaving a truncated turn in
WHITE_SPACE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)  # states; as roles of turns, the first stands for any other role
SOUND, BLANK, REPEATED, CUT = range(4)  # faults
NEXT = (USER, USER, ASSISTANT, USER)  # whose turn it is in each state
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

Costs = tuple[int, ...]  # what is left to pay, by state


def _with_inserts(costs: list[int]) -> Costs:
    """``costs``, where turns may be inserted first."""
    for _ in costs:
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0, NEVER, NEVER, 0])


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with one turn, in the order of their letters: letter, cost and next state."""
    role, fault = divmod(symbol, 4)
    yield "D", DELETE, state
    if fault in (SOUND, CUT):
        left_in = TRUNCATED if fault == CUT else 0
        if role == NEXT[state] or (role == SYSTEM and state == START):
            yield "K", left_in, role
        yield "R", left_in + REROLE, NEXT[state]


@lru_cache(maxsize=None)
def _power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Least cost from each state to each state over ``2 ** exponent`` equal turns."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*half)) for row in half)
    to = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _edits(symbol, state):
            to[state][after] = min(to[state][after], cost)
    return tuple(zip(*(_with_inserts(list(column)) for column in zip(*to))))


def _before(symbol: int, turns: int, after: Costs) -> Costs:
    """What is left to pay before a run of equal turns, given what is left after it."""
    for exponent in range(turns.bit_length()):
        if turns >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, exponent))
    return after


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=1 << 14)
def _unroll(symbol: int, turns: int, state: int, after: Costs) -> tuple[str, int]:
    """The letters of a run's edits, and the state they lead to."""
    if turns > 1:
        half = 1 << (turns - 1).bit_length() - 1
        first, state = _unroll(symbol, half, state, _relative(_before(symbol, turns - half, after)))
        second, state = _unroll(symbol, turns - half, state, after)
        return first + second, state
    now, letters = _before(symbol, 1, after), ""
    while True:
        choices = [(letter, nxt) for letter, cost, nxt in _edits(symbol, state) if cost + after[nxt] == now[state]]
        if INSERT + now[NEXT[state]] == now[state] and (not choices or choices[0][0] > "I"):
            letters, state = letters + "I", NEXT[state]
        else:
            return letters + choices[0][0], choices[0][1]


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; a symbol is 4 * role + fault."""
    runs = [(symbol, len(list(equal))) for symbol, equal in groupby(symbols)]
    left = [AT_END]
    for symbol, turns in reversed(runs):
        left.append(_before(symbol, turns, left[-1]))
    cost, state, letters = left.pop()[START], START, []
    for symbol, turns in runs:
        made, state = _unroll(symbol, turns, state, _relative(left.pop()))
        letters.append(made)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = NEXT[state]
    return cost, "".join(letters)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _report(symbols: np.ndarray, turns: np.ndarray) -> tuple:
    role, faults = symbols // 4, np.bincount(symbols % 4, minlength=4).tolist()
    pairs = np.bincount(role[:-1] * 4 + role[1:], minlength=16)
    gaps = int(turns[-1]) - int(turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0
    illegal = sum(int(n) for pair, n in enumerate(pairs) if divmod(pair, 4) not in _LEGAL)
    return gaps, *faults[1:], illegal, *cheapest_edits(symbols.astype(np.uint8).tobytes())


def _ordered(turns: DataFrame, *more: str) -> DataFrame:
    """Whole conversations in order, one after the other within each partition."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *more, F.col("turn").asc_nulls_first(), "role", "hash", "hash2")


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                                F.xxhash64(role, text).alias("hash"), F.xxhash64(F.lit(1), role, text).alias("hash2"))


def examine(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, turn numbers left out (``gaps``),
    faulty turns (``blank``, else ``duplicate``, else ``truncated``), neighbours
    whose roles do not follow each other (``illegal``), and the ``cost`` and edits
    (``audit``) of its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns without a number come first; equal numbers are ordered by
    role and a hash of the text.  A null role or text is empty.  Turns without a
    ``conv_id`` form one conversation.

    A conversation passes through one task as a sorted stream without its texts,
    which keeps nine bytes of each turn.
    """
    slim = _turns(conversations)
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    # Repeats are found across the cluster: the turns of a long conversation spread by their hash.
    slim = slim.select("conv_id", "turn", "role", "hash", "hash2", ending.alias("ending")).withColumn(
        "nth", F.expr("row_number() over (partition by conv_id, hash, hash2 order by turn nulls first)"))
    fault = (F.when(F.col("ending") == "", BLANK).when(F.col("nth") > 1, REPEATED)
             .when(~F.col("ending").isin(".", "!", "?"), CUT).otherwise(SOUND))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    slim = _ordered(slim.withColumn("symbol", (role * 4 + fault).cast("byte"))).select("conv_id", "turn", "symbol")
    key = slim.schema["conv_id"].dataType.simpleString()

    def run(batches):
        own, symbols, turns = None, [], []

        def done():
            report = _report(np.concatenate(symbols), np.concatenate(turns))
            return pa.RecordBatch.from_arrays([own, *(pa.array([v]) for v in report)],
                                              names=["conv_id", *(c.split()[0] for c in REPORT.split(", "))])

        for batch in batches:
            for first, last, value in key_runs(batch.column(0)):
                if own is None or not value.equals(own):
                    if own is not None:
                        yield done()
                    own, symbols, turns = value, [], []
                symbols.append(batch.column(2).slice(first, last - first).to_numpy())
                turns.append(batch.column(1).slice(first, last - first).drop_null().to_numpy())
        if own is not None:
            yield done()

    return slim.mapInArrow(run, f"conv_id {key}, {REPORT}")


def repair(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    ``reports`` is what ``examine`` says about the same conversations.  The turns of
    a conversation follow each other, in order, within one partition; they pass
    through as a stream.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = reports.select("conv_id", "audit")
    both = _ordered(turns.unionByName(audits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull()),
                    "is_turn").select("conv_id", "audit", "role", "text")
    key = both.schema["conv_id"].dataType.simpleString()

    def run(batches):
        edits, at, state, place = "", 0, START, 0
        for batch in batches:
            rows, made = [], []

            def put(row, role, text):
                nonlocal place
                rows.append(row)
                made.append((place, role, text))
                place += 1

            def insert(row):
                nonlocal at, state
                while edits[at:at + 1] == "I":
                    at, state = at + 1, NEXT[state]
                    put(row, ROLES[state], "")

            for row, (audit, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                if audit is not None:
                    edits, at, state, place = audit, 0, START, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit == "K":
                        state = SYSTEM if role[0] == "s" else NEXT[state]
                        put(row, role, text)
                    elif edit == "R":
                        state = NEXT[state]
                        put(row, ROLES[state], text)
                insert(row)
            if rows:
                places, roles, texts = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(places, pa.int64()), pa.array(roles), pa.array(texts)],
                    names=["conv_id", "turn", "role", "text"])

    return both.mapInArrow(run, f"conv_id {key}, turn long, role string, text string")
