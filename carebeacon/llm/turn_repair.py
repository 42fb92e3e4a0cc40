r"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Its turns are aligned with that pattern at every length it can have, by edit
distance with costs for each kind of change.  Patterns of all lengths end alike, so one table of
distances from the end serves them all.  The cost of simply renaming turns bounds the answer and
with it the band of the table that needs filling.  Of the cheapest repairs of all lengths the one
whose audit comes first in ASCII order is taken.

An audit has one letter per edit: Keep, Rerole, Delete or Insert (of a turn without text).  In a
clean stretch of eight turns all cheapest repairs keep the middle ones, as anything else costs
more, so long conversations are cut there and repaired piece by piece.

Turns are read in order of turn number, nulls first, then role and text; a null role or text
counts as empty.  Conversations are streamed in sorted order, one at a time, as a repaired
conversation is one row of the result.  Further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
          " audit string, turns array<struct<role: string, text: string>>")

SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
CLEAN = re.compile("(?:ua){4}")
GONE, OTHER = "-", "o"


def _keep(turn: str, role: str) -> int:
    """The cost of letting ``turn`` stand for ``role``."""
    return (turn.lower() != role) * RENAME + turn.isupper() * CUT_OFF


@lru_cache(1 << 14)
def align(turns: str) -> tuple[int, str]:
    """The least cost of repairing ``turns`` and the first audit in ASCII order that has it.

    Each turn is the initial of its role (``o`` for unknown ones), in upper case if its text is
    cut off, or ``-`` if the turn has to go.
    """
    n, gone = len(turns), turns.count(GONE)
    live = turns.replace(GONE, "")
    renamed = min(sum(_keep(t, "ua"[(i + first) % 2]) for i, t in enumerate(live))
                  + INSERT * (first + (len(live) + first) % 2) for first in (0, 1))
    spare = min(renamed, DELETE * len(live))

    # table[i][r]: the cost of turning turns i.. into the last r turns of the pattern.
    never = DELETE * n + INSERT * (n + spare) + 1
    width = len(live) + spare // INSERT + 1
    table = [[never] * (width + 1) for _ in range(n + 1)]
    table[n] = [INSERT * r for r in range(width + 1)]
    left = 0
    for i in range(n - 1, -1, -1):
        turn, row, below = turns[i], table[i], table[i + 1]
        left += turn != GONE
        for r in range(max(0, left - spare // DELETE), min(width, left + spare // INSERT) + 1):
            best = DELETE + below[r]
            if r:
                best = min(best, INSERT + row[r - 1])
                if turn != GONE:
                    best = min(best, _keep(turn, "ua"[r % 2]) + below[r - 1])
            row[r] = best

    def audit(r: int, system: int | None) -> str:
        """Follow the cheapest edits; a system turn at ``system`` leads, those before it go."""
        edits, i = [], 0
        if system is not None:
            edits, i = ["D" * system + "K"], system + 1
        while i < n or r:
            cost = table[i][r]
            if i < n and cost == DELETE + table[i + 1][r]:
                edits.append("D")
                i += 1
            elif r and cost == INSERT + table[i][r - 1]:
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if turns[i].lower() == "ua"[r % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(edits)

    ends = [(table[0][r], r, None) for r in range(0, width + 1, 2)]
    ends += [(DELETE * i + _keep(t, "s") + table[i + 1][r], r, i)
             for i, t in enumerate(turns) if t in "sS" for r in range(2, width + 1, 2)]
    least = min(cost for cost, _, _ in ends)
    return least, min(audit(r, system) for cost, r, system in ends if cost == least)


def pieces(turns: str) -> Iterator[str]:
    """Cut ``turns`` in the middle of clean stretches."""
    start = 0
    for clean in CLEAN.finditer(turns):
        yield turns[start:clean.start() + 4]
        start = clean.start() + 4
    yield turns[start:]


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """The values of ``REPORT`` for one conversation, rows of (turn, role, text) in order."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    marks = []
    for _, role, text in rows:
        words = text.strip(SPACE)
        mark = role[:1] if role[:1] in ("u", "a", "s") else OTHER
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        if fault:
            faults[fault] += 1
            mark = mark.upper() if fault == "truncated" else GONE
        marks.append(mark)
        seen.add((role, text))
    repairs = [align(piece) for piece in pieces("".join(marks))]
    audit = "".join(a for _, a in repairs)

    repaired, left, expected = [], iter(rows), "u"
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        repaired.append({"role": role if edit == "K" else ROLES[expected], "text": text})
        expected = "a" if repaired[-1]["role"][:1] == "u" else "u"
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in LEGAL for a, b in zip(rows, rows[1:]))
    return gaps, *faults.values(), illegal, sum(c for c, _ in repairs), audit, repaired


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv``, the number of each fault, the cost and audit of the
    repair, and the repaired ``turns``.

    ``gaps`` are missing turn numbers and ``illegal`` neighbouring turns whose roles don't follow
    each other; blank and repeated turns are always deleted.
    """
    report = T._parse_datatype_string(REPORT)
    schema = T.StructType([turns.schema[conv], *report])
    kinds = pa.schema([(f.name, pa.string() if f.name == "audit" else pa.int64()) for f in report][:-1])
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        done: list[tuple] = []
        current = kind = None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*done))
            types = [kind, *kinds.types, said]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for part in batches:
            kind = part.schema.field(0).type
            for key, *row in zip(*(c.to_pylist() for c in part.columns)):
                if rows and key != current:
                    done.append((current, *repair(rows)))
                    rows = []
                current = key
                rows.append(tuple(row))
            if done:
                yield batch()
                done = []
        if rows:
            done.append((current, *repair(rows)))
            yield batch()

    content = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (role, text)]
    return turns.select(conv, F.col(turn).cast("long").alias(turn), *content).repartition(
        F.col(conv)).sortWithinPartitions(conv, turn, role, text).mapInArrow(scan, schema)
