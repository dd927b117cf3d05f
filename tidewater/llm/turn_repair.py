"""Repair the turn structure of conversations at the least cost.

Chat training needs conversations whose roles read: perhaps one system turn, then
pairs of a user and an assistant turn.  Each turn is kept, given another role or
deleted, and empty turns are inserted, so that the sum of :data:`COST` is least.

Equal neighbours (same role, same fault) form a run.  The costs of passing one turn
are a 4x4 matrix in min-plus arithmetic, one row and column for each state that the
role pattern can be in; a run of n turns multiplies by the binary powers of that matrix,
which are computed once.  The edits are then read off run by run.

Turns are sorted by conversation and pass through the tasks as a stream: a task holds
the runs and the edits of one conversation, a letter each, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ship_package

#: What each edit costs; a truncated turn that isn't deleted adds one.
COST = {"D": 3, "I": 2, "K": 0, "R": 2}

_INF = float("inf")
_SPACE = " \t\n\v\f\r"
# States of the role pattern: nothing yet, after a system, a user, an assistant turn.
_STATES = range(4)
_KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# A turn that is inserted or gets another role takes the one that the pattern needs next.
_NEEDED = {0: 2, 1: 2, 2: 3, 3: 2}
_ENDS = (0, _INF, _INF, 0)
_ROLE = {2: "user", 3: "assistant"}


# ------------------------------------------------------------------ edits of one conversation


def _moves(symbol: str, state: int) -> dict[str, tuple[int, float]]:
    """The edits of one turn in ``state``, each with the next state and its cost."""
    initial, fault = symbol
    moves = {"D": (state, COST["D"])}
    if fault in "bd":
        return moves
    extra = int(fault == "t")
    if state in _KEEP.get(initial, {}):
        moves["K"] = (_KEEP[initial][state], COST["K"] + extra)
    moves["R"] = (_NEEDED[state], COST["R"] + extra)
    return moves


def _insert(costs: list[float]) -> list[float]:
    """Lower the costs to finish from each state by inserting turns first."""
    for _ in _STATES:
        costs = [min(costs[q], COST["I"] + costs[_NEEDED[q]]) for q in _STATES]
    return costs


def _times(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in _STATES) for j in _STATES) for i in _STATES)


@lru_cache(maxsize=4096)
def _power(symbol: str, k: int) -> tuple:
    """Least costs of passing 2**k equal turns, from each state to each state."""
    if k:
        half = _power(symbol, k - 1)
        return _times(half, half)
    columns = []
    for end in _STATES:
        direct = [min((c for to, c in _moves(symbol, q).values() if to == end), default=_INF) for q in _STATES]
        columns.append(_insert(direct))
    return tuple(zip(*columns))


@lru_cache(maxsize=65536)
def _before(symbol: str, k: int, after: tuple) -> tuple[float, tuple]:
    """Costs to finish before 2**k equal turns, as their least and what each state adds to it."""
    costs = [min(row[j] + after[j] for j in _STATES) for row in _power(symbol, k)]
    least = min(costs)
    return least, tuple(c - least for c in costs)


@lru_cache(maxsize=65536)
def _edits_of_one(symbol: str, state: int, after: tuple) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits for one turn, and the state they lead to."""
    done = ""
    while True:
        moves = _moves(symbol, state)
        direct = [min((c + after[to] for to, c in _moves(symbol, q).values()), default=_INF) for q in _STATES]
        total = _insert(direct)
        choices = {letter: cost + after[to] for letter, (to, cost) in moves.items()}
        choices["I"] = COST["I"] + total[_NEEDED[state]]
        letter = min(x for x, cost in choices.items() if cost == total[state])
        done += letter
        if letter != "I":
            return done, moves[letter][0]
        state = _NEEDED[state]


def _edits(symbol: str, k: int, state: int, after: tuple, found: list[str]) -> int:
    """Add the edits of 2**k equal turns to ``found``, half by half; returns the state they lead to."""
    if k == 0:
        letters, state = _edits_of_one(symbol, state, after)
        found.append(letters)
        return state
    state = _edits(symbol, k - 1, state, _before(symbol, k - 1, after)[1], found)
    return _edits(symbol, k - 1, state, after, found)


def cheapest_edits(runs: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits' initials in order.

    ``runs`` holds (symbol, number of turns); a symbol is the role's initial and the
    fault: ``b`` blank, ``d`` duplicate, ``t`` truncated or ``-`` none.  Edits are
    (K)eep, change (R)ole, (D)elete and (I)nsert; of equally cheap ones the
    ASCII-least are taken.
    """
    blocks = [(symbol, k) for symbol, n in runs for k in range(n.bit_length()) if n >> k & 1]
    end = tuple(_insert(list(_ENDS)))
    later, total = [end], 0
    for symbol, k in reversed(blocks):
        least, costs = _before(symbol, k, later[-1])
        later.append(costs)
        total += least
    total += later[-1][0]
    state, letters = 0, []
    for (symbol, k), after in zip(blocks, reversed(later[:-1])):
        state = _edits(symbol, k, state, after, letters)
    while _ENDS[state] != 0:
        letters.append("I")
        state = _NEEDED[state]
    return int(total), "".join(letters)


# ------------------------------------------------------------------ tables


def _ordered(turns: DataFrame) -> DataFrame:
    """Plain columns of the turns; null roles and texts count as one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(role, F.lit("\n"), text)).alias("digest"),
    )


_ORDER = ["turn", "role", "digest"]  # ascending, so nulls come first


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per turn: its position in the conversation, its role's initial and its first fault.

    Turns are ordered by ``turn``, nulls first; turns of one number by role and text.
    """
    end = F.substring(F.rtrim(F.col("text"), F.lit(_SPACE)), -1, 1)
    slim = _ordered(turns).select("conv_id", "turn", "role", "digest", end.alias("end"))
    by_conversation = Window.partitionBy("conv_id").orderBy(*_ORDER)
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", "b").when(F.col("repeated"), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    return (
        slim.repartition("conv_id").withColumn("repeated", repeat)
        .select("conv_id", "turn", F.row_number().over(by_conversation).alias("position"),
                F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), fault.alias("fault"))
        .sortWithinPartitions("conv_id", "position")
    )


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and edits.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault; ``illegal`` counts neighbours whose roles may not
    follow each other; ``cost`` and ``audit`` are what :func:`cheapest_edits` gives.
    Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    ship_package(turns.sparkSession)
    faults = find_faults(turns)
    key = faults.schema["conv_id"]
    names = ["conv_id", *[part.split()[0] for part in _REPORT.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, rows, now = None, [], None
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, turn, position, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    if now:
                        rows.append(now.report())
                    now = _Conversation(conv)
                now.add(turn, initial, fault)
            if len(rows) >= 1000:
                yield _batch(rows, names, kind)
                rows = []
        if now:
            yield _batch([*rows, now.report()], names, kind)

    return faults.mapInArrow(run, f"conv_id {key.dataType.simpleString()}, {_REPORT}")


def _batch(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * (len(names) - 2), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


class _Conversation:
    """Counts and runs of one conversation, turn by turn."""

    def __init__(self, conv: object) -> None:
        self.conv = conv
        self.turns: list = [None, None, 0]  # lowest, highest, distinct
        self.faults = {"b": 0, "d": 0, "t": 0, "-": 0}
        self.illegal = 0
        self.last = ""
        self.runs: list[list] = []

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.turns[1]:
            low = turn if self.turns[0] is None else self.turns[0]
            self.turns = [low, turn, self.turns[2] + 1]
        self.faults[fault] += 1
        self.illegal += bool(self.last) and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        symbol = (initial if initial in _KEEP else "?") + fault
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])

    def report(self) -> tuple:
        low, high, distinct = self.turns
        gaps = 0 if low is None else high - low + 1 - distinct
        return self.conv, gaps, *[self.faults[f] for f in "bdt"], self.illegal, *cheapest_edits(self.runs)


def repair_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the edits of ``plan`` to ``turns``: one row per turn that the repair leaves.

    Returns conv_id, position (from 1), role and text.  The rows of a conversation
    leave its task in order.
    """
    ship_package(turns.sparkSession)
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plan.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:-1]], "audit")
    both = (
        edits.unionByName(rows).repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
        .select("conv_id", "role", "text", "audit")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now = None, None
        for batch in batches:
            kind, out = batch.schema.field(0).type, []
            for conv, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None:
                    now.take(role, text, out)
                else:
                    if now:
                        now.finish(out)
                    now = _Repair(conv, audit)
            yield _turn_batch(out, kind)
        if now:
            out = []
            now.finish(out)
            yield _turn_batch(out, kind)

    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position long, role string, text string"
    return both.mapInArrow(run, schema)


class _Repair:
    """Applies the edits of one conversation to its turns, as these come."""

    def __init__(self, conv: object, audit: str) -> None:
        self.conv, self.letters = conv, iter(audit)
        self.state = self.position = 0

    def _add(self, role: str | None, text: str, out: list[tuple]) -> None:
        self.state = _NEEDED[self.state] if role is None else _KEEP[role[:1]][self.state]
        self.position += 1
        out.append((self.conv, self.position, role or _ROLE[self.state], text))

    def take(self, role: str, text: str, out: list[tuple]) -> None:
        while (letter := next(self.letters)) == "I":
            self._add(None, "", out)
        if letter != "D":
            self._add(role if letter == "K" else None, text, out)

    def finish(self, out: list[tuple]) -> None:
        for _ in self.letters:  # only insertions can follow the last turn
            self._add(None, "", out)


def _turn_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [kind, pa.int64(), pa.string(), pa.string()]
    names = ["conv_id", "position", "role", "text"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written ``role:text`` on lines of their own.

    Takes the result of :func:`repair_turns` as it is, whose rows are in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield _digest_batch(done, kind)
        if digest:
            yield _digest_batch([(now, digest.hexdigest())], kind)

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
