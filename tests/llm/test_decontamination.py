"""Benchmark passages in documents, against a plain search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from carebeacon.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple[str, str | None]], window: int):
    """(words, words hit, items found), by comparing every window with every other."""
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        length = min(window, len(theirs))
        known = {tuple(theirs[i:i + length]) for i in range(len(theirs) - length + 1)} if length else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in known:
                hit.update(range(i, i + length))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_hits_equal_a_plain_search_in_one_or_many_passes(spark):
    rng = random.Random(5)

    def text(n: int) -> str:
        return "".join(rng.choice(["a", "B", "c", "É", "d1"]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(f"i{n}", text(rng.choice([1, 2, 3, 5, 9, 40]))) for n in range(30)]
    items += [("same", items[0][1]), ("same", items[1][1]), ("none", None), ("empty", " ,. ")]
    docs = [(n, text(rng.choice([0, 1, 4, 30, 90]))) for n in range(80)] + [(80, None), (81, "x" * 300_000 + " " + items[5][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items + items[:3], "item_id string, text string")
    want = {n: plain(t, items, 5) for n, t in docs}
    assert any(w[1] for w in want.values()) and any(not w[1] for w in want.values())
    for size in (1 << 20, 400):
        found = decontamination.find_benchmark_passages(frame, benchmark, 5, size)
        got = found.select("doc_id", "n_words", decontamination.hit_words().alias("hit"), F.col("items")).collect()
        assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in got} == want
    assert decontamination.find_benchmark_passages(frame, benchmark.limit(0)).where("size(hits) > 0").count() == 0
    assert decontamination.find_benchmark_passages(frame.limit(0), benchmark).count() == 0
