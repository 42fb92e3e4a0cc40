"""Back-to-back repetitions against a comparison at every period, on texts made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from carebeacon.llm import repetitions


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= period and i + period - start >= repetitions.LEAST:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def kept(words: list[str]) -> str:
    gone = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng: random.Random) -> list[str]:
    """Random words with loops, some of them made of much shorter loops."""
    words = [f"w{rng.randrange(rng.choice((1, 2, 3, 40)))}" for _ in range(rng.randint(0, 260))]
    for _ in range(rng.randint(0, 4) if len(words) > 9 else 0):
        at, period = rng.randrange(len(words)), rng.randint(1, 90)
        block = words[at:at + period]
        if rng.random() < 0.5:
            block = (block[:rng.randint(1, 5)] * period)[:len(block)]
        for i in range(at, min(len(words), at + rng.randint(1, 4) * period)):
            words[i] = block[(i - at) % len(block)]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_every_run_is_found_and_none_else(seed):
    rng = random.Random(seed)
    for _ in range(20):
        texts = [looping(rng) for _ in range(10)]
        counts, runs, collapsed = repetitions.describe(pa.array([" ".join(t) for t in texts]))
        assert counts.to_pylist() == [len(t) for t in texts]
        assert [[tuple(r.values()) for r in rs] for rs in runs.to_pylist()] == [all_runs(t) for t in texts]
        assert collapsed.to_pylist() == [kept(t) for t in texts]


def test_odd_documents(spark):
    long = " ".join(map(str, range(3000)))
    rows = [(1, f"{long}\n{long}", "own"), (2, None, "own"), (3, " \t", "own"), (None, "x " * 20, None),
            (None, "x " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = repetitions.with_runs(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    got = {(r.doc_id, r.n_words, tuple(tuple(x) for x in r.runs), r.collapsed) for r in found.collect()}
    assert got == {(1, 6000, ((0, 6000, 3000),), long), (2, 0, (), ""), (3, 0, (), ""),
                   (None, 20, ((0, 20, 1),), "x")}
    assert found.count() == 5 and repetitions.with_runs(docs.limit(0)).count() == 0
