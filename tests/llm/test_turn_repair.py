"""Conversation repair against a shortest-path search, on conversations made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from carebeacon.llm import turn_repair

START, SYSTEM, USER, ASSISTANT = range(4)


def cheapest(turns: str) -> tuple[int, str]:
    """The least cost and first audit, by searching all edits with the last role as state."""
    heap, seen = [(0, "", 0, START)], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in (START, ASSISTANT):
            return cost, audit
        role, after = ("a", ASSISTANT) if last == USER else ("u", USER)
        heapq.heappush(heap, (cost + 3, audit + "I", i, after))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
        turn, cut_off = turns[i].lower(), 3 * turns[i].isupper()
        if turn == "s" and last == START:
            heapq.heappush(heap, (cost + cut_off, audit + "K", i + 1, SYSTEM))
        if turn == role:
            heapq.heappush(heap, (cost + cut_off, audit + "K", i + 1, after))
        elif turn != "-":
            heapq.heappush(heap, (cost + cut_off + 3, audit + "R", i + 1, after))


@pytest.mark.parametrize("seed", range(4))
def test_repairs_are_the_cheapest_and_first(seed):
    rng = random.Random(seed)
    for _ in range(2500):
        noise = rng.choice((0.1, 0.3, 1))
        turns = "".join(t if rng.random() > noise else rng.choice("uasoUAS-")
                        for t in "s"[:rng.randint(0, 1)] + "ua" * rng.randint(0, 12))
        pieces = [turn_repair.align(p) for p in turn_repair.pieces(turns)]
        assert (sum(c for c, _ in pieces), "".join(a for _, a in pieces)) == cheapest(turns)


def test_faults_are_counted_and_mended(spark):
    # Made-up turns: a gap, a repeat, an empty and a cut-off turn, and a missing question.
    rows = [(1, 1, "user", "Hi.", 0), (1, 2, "assistant", "Hello.", 0), (1, 2, "assistant", "Hello.", 0),
            (1, 5, "assistant", "And so", 0), (1, 6, "user", " ", 0), (2, None, None, None, 0),
            (3, 1, "system", "Be kind.", 0), (None, 1, "user", "Who?", 0), (None, 2, "assistant", "You.", 0)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(turns).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (12, "KKDDD")
    assert [tuple(t) for t in one.turns] == [("user", "Hi."), ("assistant", "Hello.")]
    assert (got[2].gaps, got[2].audit, got[2].turns) == (0, "D", [])
    assert (got[3].cost, got[3].audit) == (4, "D")
    assert got[None].audit == "KK" and len(got) == 4
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation_is_repaired_in_pieces(spark):
    roles = ["user", "assistant"] * 20_000
    rows = [(i, r, f"Turn {i}.") for i, r in enumerate(roles) if i not in (777, 30_000)]
    turns = spark.createDataFrame(rows, "turn int, role string, text string").selectExpr("'x' conv_id", "*")
    (only,) = turn_repair.repair_conversations(turns).collect()
    assert (only.cost, only.gaps, only.audit.count("I"), len(only.turns)) == (6, 2, 2, 40_000)
