"""Conversation repair against a search through all edits, over chat turns made up for this test."""

import hashlib
import heapq
import random

from archspark.llm import conversation_repair

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def cheapest_edits(turns):
    """``(cost, edits, repaired turns)`` by a search over every way to edit ``turns(role, text, fault)``."""
    heap, done = [(0, "", 0, 0, ())], {}
    while heap:
        cost, audit, i, place, kept = heapq.heappop(heap)
        if (i, place) in done:
            continue
        done[i, place] = cost, audit, kept
        for role in "ua":
            if role in NEXT[place]:
                heapq.heappush(heap, (cost + 5, audit + "I", i, NEXT[place][role], (*kept, (NAMES[role], ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, place, kept))
        if fault not in ("blank", "duplicate"):
            more = 5 if fault else 0
            for edit, own, name, extra in [("K", role[:1], role, 0), *(("R", r, NAMES[r], 1) for r in "ua")]:
                if own in NEXT[place]:
                    heapq.heappush(heap, (cost + more + extra, audit + edit, i + 1, NEXT[place][own], (*kept, (name, text))))
    return min(done[k] for k in ((len(turns), 0), (len(turns), 3)) if k in done)


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def test_repair_equals_a_search_of_all_edits(spark):
    rng = random.Random(5)
    talks = {c: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  rng.choice(["", " \t", "Yes.", "No!", "Why?", "cut of", *(f"Turn {k}." for k in range(9))]))
                 for _ in range(rng.randrange(1, 14))] for c in range(300)}
    talks[300] = [("user" if k % 2 else "assistant", f"Turn {k}{'.' * (k % 7 > 0)}") for k in range(3000)]
    talks[301] = [("user", "Hello.")] * 500
    rows = [(c, 2 * i if c % 2 else i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "Lost.", "x"))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string").repartition(7)
    report, repaired = conversation_repair.repair_conversations(frame)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.transcript_digests(repaired).collect()}
    after: dict = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    report = {r.conv_id: r for r in report.collect()}
    assert set(report) == set(talks)
    for c, turns in talks.items():
        found = faults(turns)
        cost, audit, kept = cheapest_edits([(*t, f) for t, f in zip(turns, found)])
        r = report[c]
        assert (r.cost, r.audit, after.get(c, [])) == (cost, audit, list(kept)), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.gaps == (len(turns) - 1 if c % 2 else 0)
        assert digests.get(c) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest() if kept else None)


def test_missing_values_and_equal_turn_numbers(spark):
    schema = "conv_id string, turn long, role string, text string"
    rows = [("a", None, "user", "First."), ("a", 1, "assistant", "Second."), ("a", 1, "assistant", "Second."), ("b", None, None, None)]
    report, repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, schema))
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in report.collect()} == {"a": (0, 0, 1, "KKD"), "b": (0, 1, 0, "D")}
    assert repaired.count() == 2
    report, repaired = conversation_repair.repair_conversations(spark.createDataFrame([], schema))
    assert report.count() == 0 and repaired.count() == 0
