"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in turns, the assistant
last; or nothing at all. Turns may be kept (K), given the role that fits (R), deleted (D), and empty
turns inserted (I). Blank turns and repetitions must go; a truncated one costs extra if it stays.
What came before matters only through four states: nothing yet, or the role of the last turn kept.

Repairs are found by divide and conquer. One pass forward from the start and one backward from the
end give the cost of reaching the middle in each state and of going on from there. The crossing with
the least sum is right; among equal ones, that whose edits read first in the alphabet. Both halves
are then solved alike, which needs no table of all turns and states.

Long conversations are cut into segments, which different tasks summarise by the cost from each state
to each other one. The summaries of a conversation give the states at its cuts, and the segments are
then repaired in parallel.

Turns are ordered by turn, nulls first, then role and text. A null role or text counts as one space.
Repeated rows are repetitions. Conversations without an id are one. Further columns are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SEGMENT_TURNS = 1 << 15

#: States, which are also the kinds of roles: nothing yet, system, user, assistant. Other roles are 0.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
_FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_FAULTS = ("blank", "duplicate", "truncated")
_NEVER = 1 << 40


@lru_cache(maxsize=None)
def steps(code: int) -> tuple[dict[int, tuple[int, str]], ...]:
    """For each state the ways past a turn: the state after it, the cost and the edits.

    ``code`` is the kind of the turn's role plus 4 for a turn that must go, 8 for a truncated one.
    """
    kind, doomed, extra = code & 3, code & 4, TRUNCATED if code & 8 else 0
    found: tuple[dict, ...] = ({}, {}, {}, {})
    for start in range(4):
        state, cost, edits = start, 0, ""
        for _ in range(3):  # two insertions reach every state that any number of them reaches
            ways = [(state, cost + DELETE, edits + "D")]
            if not doomed:
                ways.append((_FITTING[state], cost + extra + REROLE, edits + "R"))
                if kind and (kind == _FITTING[state] or (kind, state) == (SYSTEM, START)):
                    ways.append((kind, cost + extra, edits + "K"))
            for after, *way in ways:
                found[start][after] = min(found[start].get(after, (_NEVER, "")), tuple(way))
            state, cost, edits = _FITTING[state], cost + INSERT, edits + "I"
    return found


#: Cost and insertions that end a conversation in each state.
_ENDING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


@lru_cache(maxsize=1 << 16)
def _onward(costs: tuple, ranks: tuple, code: int) -> tuple[tuple, tuple, int]:
    """Costs of all states after one more turn, the alphabetic order of their edits, and the common cost."""
    best: list = [(_NEVER, 0, "")] * 4
    for state, ways in enumerate(steps(code)):
        for after, (cost, edits) in ways.items():
            best[after] = min(best[after], (min(costs[state] + cost, _NEVER), ranks[state], edits))
    return _levelled([b[0] for b in best], [b[1:] for b in best])


def _levelled(costs: list[int], order: list) -> tuple[tuple, tuple, int]:
    low = min(costs)
    places = sorted(range(4), key=lambda s: (costs[s] >= _NEVER, order[s]))
    return tuple(c - low if c < _NEVER else _NEVER for c in costs), tuple(places.index(s) for s in range(4)), low


@lru_cache(maxsize=1 << 16)
def _back(costs: tuple, code: int) -> tuple:
    """Costs of going on from each state before a turn, above the least of them."""
    before = [min(min(cost + costs[after], _NEVER) for after, (cost, _) in ways.items()) for ways in steps(code)]
    return tuple(c - min(before) if c < _NEVER else _NEVER for c in before)


def _only(state: int) -> tuple:
    return tuple(0 if s == state else _NEVER for s in range(4))


def forward(codes: bytes, start: int) -> tuple[list[int], tuple]:
    """Cost of every state after the turns, and the alphabetic order of the edits that lead there."""
    costs, ranks, total = _only(start), (0, 0, 0, 0), 0
    for code in codes:
        costs, ranks, more = _onward(costs, ranks, code)
        total += more
    return [c + total if c < _NEVER else _NEVER for c in costs], ranks


def repair(codes: bytes, start: int, end: int) -> list[str]:
    """The cheapest edits from one state to another, a string per turn; of equal ones the first in the alphabet."""
    if len(codes) == 1:
        return [steps(codes[0])[start][end][1]]
    middle = len(codes) // 2
    costs, ranks = forward(codes[:middle], start)
    rest = _only(end)
    for code in reversed(codes[middle:]):
        rest = _back(rest, code)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return repair(codes[:middle], start, crossing) + repair(codes[middle:], crossing, end)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """Turns with their place in the order of all turns, and the first fault of each that has one."""
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = stored(rows.select("conv_id", "turn", *filled)
                   .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
                   .sortWithinPartitions("conv_id", "turn", "role", "text")
                   .withColumn("row", F.monotonically_increasing_id()), "conversation-turns")
    marked = turns.select("conv_id", "row", "role", F.sha2("text", 256).alias("digest"),
                          F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1)).alias("last"))
    first = (marked.groupBy("conv_id", "role", "digest").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("of"), F.col("role").alias("by"),
                                    F.col("digest").alias("saying"), "first"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("saying"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("row") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    faults = marked.join(first, same, "left").select("row", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    return stored(turns.join(faults, "row"), "conversation-faults")


def _segments(turns: DataFrame) -> DataFrame:
    """Stretches of conversations in order, each with its turns' codes and its costs between states."""
    kind = F.coalesce(*(F.when(F.col("initial") == r[0], k) for k, r in enumerate(ROLES) if r), F.lit(0))
    code = kind + F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, first long, codes binary, rows array<long>, costs array<long>, ranks array<int>"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, codes, rows = None, bytearray(), []

        def segment() -> pa.RecordBatch:
            ways = [forward(bytes(codes), s) for s in range(4)]
            return pa.RecordBatch.from_arrays(
                [pa.array([held[0]], id_type), pa.array(rows[:1], pa.int64()), pa.array([bytes(codes)]),
                 pa.array([rows], pa.list_(pa.int64())), pa.array([[c for w in ways for c in w[0]]], pa.list_(pa.int64())),
                 pa.array([[r for w in ways for r in w[1]]], pa.list_(pa.int32()))],
                names=["conv_id", "first", "codes", "rows", "costs", "ranks"])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conversation, row, own in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "row", "code")), strict=True):
                if rows and (held != (conversation,) or len(rows) == SEGMENT_TURNS):
                    yield segment()
                    codes, rows = bytearray(), []
                held = (conversation,)
                codes.append(own)
                rows.append(row)
        if rows:
            yield segment()

    coded = turns.select("conv_id", "row", code.cast("int").alias("code"))
    return stored(coded.repartitionByRange("row").sortWithinPartitions("row").mapInArrow(cut, schema), "conversation-segments")


def _crossings(segments: DataFrame) -> DataFrame:
    """States at both ends of every segment, the insertions after it, and the conversation's cost."""
    def solve(parts: list[dict]) -> Iterator[tuple]:
        costs, ranks, came = [0, _NEVER, _NEVER, _NEVER], (0, 0, 0, 0), []
        for part in parts:
            best = [min((min(costs[s] + part["costs"][4 * s + t], _NEVER), ranks[s], part["ranks"][4 * s + t], s)
                        for s in range(4)) for t in range(4)]
            came.append([b[3] for b in best])
            costs = [b[0] for b in best]
            ranks = _levelled(costs, [b[1:3] for b in best])[1]
        state = min(range(4), key=lambda s: (costs[s] + _ENDING[s][0], ranks[s]))
        ending, cost = _ENDING[state][1], costs[state] + _ENDING[state][0]
        for part, before in zip(reversed(parts), reversed(came), strict=True):
            yield part["first"], before[state], state, ending, cost
            state, ending, cost = before[state], "", 0

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("first", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("ending", pa.string()),
                            ("cost", pa.int64())])
        parts: list[dict] = []
        for batch in batches:
            done: list[tuple] = []
            for part in batch.to_pylist():
                if parts and parts[0]["conv_id"] != part["conv_id"]:
                    done += solve(parts)
                    parts = []
                parts.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [()] * 5, schema)],
                                             schema=schema)
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*solve(parts)), schema)], schema=schema)

    return (segments.select("conv_id", "first", "costs", "ranks").repartition("conv_id")
            .sortWithinPartitions("conv_id", "first")
            .mapInArrow(fold, "first long, start int, end int, ending string, cost long"))


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every turn, with the role that an inserted or changed turn gets."""
    for batch in batches:
        for part in batch.to_pylist():
            found = repair(part["codes"], part["start"], part["end"])
            found[-1] += part["ending"]
            state, edits = part["start"], []
            for code, own in zip(part["codes"], found, strict=True):
                edits.append([])
                for edit in own:
                    if edit != "D":
                        state = code & 3 if edit == "K" else _FITTING[state]
                    edits[-1].append({"edit": edit, "new_role": ROLES[state] if edit in "IR" else None})
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["conv_id"]] * len(found), batch.schema.field("conv_id").type), pa.array(part["rows"], pa.int64()),
                 pa.array(edits, pa.list_(pa.struct([("edit", pa.string()), ("new_role", pa.string())]))),
                 pa.array([part["cost"]] + [0] * (len(found) - 1), pa.int64())], names=["conv_id", "row", "edits", "cost"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every turn of ``rows`` (conv_id, turn, role, text) with its first fault and its edits.

    ``row`` gives the order of turns, ``initial`` that of the role. ``edits`` lists (edit, new_role) in
    order; the cost of a conversation stands on one of its turns, the others have 0.
    """
    turns = ordered_turns(rows)
    segments = _segments(turns)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    edits = segments.select("conv_id", "first", "codes", "rows").join(_crossings(segments), "first").mapInArrow(
        _edited, f"conv_id {conv_type}, row long, edits array<struct<edit:string,new_role:string>>, cost long")
    return turns.join(stored(edits.drop("conv_id"), "conversation-edits"), "row")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The conversations after all edits: conv_id, row, place (order within a row), role, text."""
    each = edited.select("conv_id", "row", "role", "text", F.posexplode("edits").alias("place", "edit")).where("edit.edit <> 'D'")
    return each.select("conv_id", "row", "place", F.coalesce("edit.new_role", "role").alias("role"),
                       F.when(F.col("edit.edit") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_audits(edited: DataFrame) -> DataFrame:
    """Per conversation: faults of each kind, illegal neighbours, cost and the edits as one string."""
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in _FAULTS]
    letters = F.array_join(F.transform("edits", lambda e: e["edit"]), "")
    # A turn a row: a letter or two. Sorting them in one place is the form of the result.
    together = edited.groupBy("conv_id").agg(
        *counts, F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("row", letters.alias("edits"), "initial"))).alias("turns"))
    pair = F.zip_with(F.slice("turns", 1, F.size("turns") - 1), F.slice("turns", 2, F.size("turns")),
                      lambda a, b: F.concat(a["initial"], b["initial"]))
    return together.select("conv_id", *_FAULTS, F.size(F.filter(pair, lambda p: ~p.isin("su", "ua", "au"))).cast("long")
                           .alias("illegal"), "cost", F.array_join(F.col("turns.edits"), "").alias("audit"))
