"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

import heapq
import random

from cardlens.llm import conversation_repair as repairs

FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _search(turns):
    """Cheapest edits by trying them in order of cost, then alphabet."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, out = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, edits, list(out)
        fits = FITTING[state]
        heapq.heappush(heap, (cost + 3, edits + "I", i, fits, (*out, (NAMES[fits], ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, out))
            extra = 3 * (fault == "truncated")
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + extra + 3, edits + "R", i + 1, fits, (*out, (NAMES[fits], text))))
                if role[:1] == fits or (role[:1], state) == ("s", ""):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[0], (*out, (role, text))))


def _check(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, row string")
    edited = repairs.repair_conversations(frame.repartition(3))
    audits = {r.conv_id: r for r in repairs.conversation_audits(edited).collect()}
    left = {}
    for r in sorted(repairs.repaired_turns(edited).collect(), key=lambda r: (r.row, r.place)):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    for conversation in {r[0] for r in rows}:
        turns, seen = [], set()
        fill = lambda x: " " if x is None else x
        own = sorted((t is not None, t or 0, fill(role), fill(text)) for c, t, role, text in rows if c == conversation)
        for *_, role, text in own:
            last = text.strip(" \t\n\r")[-1:]
            turns.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen
                          else None if last in ".!?" else "truncated"))
            seen.add((role, text))
        cost, edits, out = _search(turns)
        found = audits[conversation]
        assert (found.cost, found.audit, left.get(conversation, [])) == (cost, edits, out), turns
        assert [found.blank, found.duplicate, found.truncated] == [sum(t[2] == f for t in turns)
                                                                  for f in ("blank", "duplicate", "truncated")]
        assert found.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_repairs_like_a_search(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
             rng.choice(["Yes.", "No!", "and so", " \n", "", None, "What? ", f"Turn {k}."]))
            for c in range(60) for k in range(rng.randint(1, 12))]
    _check(spark, rows)
    monkeypatch.setattr(repairs, "SEGMENT_TURNS", 3)  # long conversations are cut into segments
    _check(spark, rows)


def test_no_turns_no_repairs(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repairs.conversation_audits(repairs.repair_conversations(frame)).count() == 0
