"""Repairs of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from profilesync.llm import conversation_repair

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
TURNS = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns):
    """Faults, cost, audit and lines of the best repair, by Dijkstra's search over (cost, audit)."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return faults, cost, audit, list(lines)
        if (i, state) in done:
            continue
        done.add((i, state))
        fits = NEXT[state]
        options = [(3, "I", i, fits[0], (f"{fits}:",))]
        if i < len(turns):
            _, role, text = turns[i]
            options.append((4, "D", i + 1, state, ()))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                options.append((3 + extra, "R", i + 1, fits[0], (f"{fits}:{text}",)))
                if role[:1] == fits[0] or (state == "" and role[:1] == "s"):
                    options.append((extra, "K", i + 1, role[:1], (f"{role}:{text}",)))
        for price, letter, at, then, more in options:
            heapq.heappush(queue, (cost + price, audit + letter, at, then, lines + more))


@pytest.mark.parametrize("chunk_turns", [2, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk_turns):
    monkeypatch.setattr(conversation_repair, "CHUNK_TURNS", chunk_turns)
    rng, given = random.Random(chunk_turns), {}
    for conv in range(150):
        turns = [(rng.choice([i, i + 2, None]), rng.choice(["user", "assistant", "system", "tool", "", " "]),
                  rng.choice(["Yes.", "no", " \n", "", "Why?", f"Number {i}."])) for i in range(rng.choice([1, 3, 6, 40]))]
        given[conv] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    rows = [(conv, *turn, "own") for conv, turns in given.items() for turn in turns]
    rng.shuffle(rows)
    repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS)).cache()
    lines = {r["conv_id"]: [line[2] for line in r["lines"]] for r in conversation_repair.repaired_turns(repaired).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "step", F.concat_ws(":", "role", "text")))).alias("lines")).collect()}
    found = {r["conv_id"]: r for r in conversation_repair.summarise_repairs(repaired).collect()}
    assert set(found) == set(given)
    for conv, turns in given.items():
        faults, cost, audit, expected = cheapest(turns)
        row = found[conv]
        assert (row["cost"], row["audit"]) == (cost, audit) and lines.get(conv, []) == expected
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(expected).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, _, _ in turns if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_missing_values_and_empty_tables(spark):
    table = spark.createDataFrame([(None, None, None, None, None), (None, 1, "user", "Hi.", None)], TURNS)
    rows = conversation_repair.summarise_repairs(conversation_repair.repair_conversations(table)).collect()
    assert [(r["conv_id"], r["blank"], r["cost"], r["audit"]) for r in rows] == [(None, 1, 7, "DKI")]
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0
