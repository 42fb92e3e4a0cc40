"""Classes of near copies against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carebeacon.llm import near_duplicates as nd


def edited(rng: random.Random, text: list[str], edits: int) -> list[str]:
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"new{rng.randrange(10**9)}"
    return text


def all_classes(texts: list[str]) -> list[int]:
    """The least position linked to each text, by all pairs that share a band and are alike."""
    keys, _ = nd.band_keys(pa.array(texts))
    found = list(range(len(texts)))

    def root(i: int) -> int:
        while found[i] != i:
            i = found[i]
        return i

    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (keys[i] == keys[j]).any()]
    left, right = (pa.array([texts[p[side]] for p in pairs]) for side in (0, 1))
    for (i, j), alike in zip(pairs, nd.weighted_jaccard(left, right)):
        if alike >= nd.SIMILARITY:
            a, b = sorted((root(i), root(j)))
            found[b] = a
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("growth", (2, 16))
def test_no_class_is_split_or_joined(spark, growth):
    """Groups around one original, where many copies resemble only each other or a settled one."""
    rng = random.Random(growth)
    texts = []
    for _ in range(6):
        original = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        branch = edited(rng, original, 5)
        texts += [edited(rng, rng.choice((original, original, branch)), rng.randint(0, 6)) for _ in range(40)]
    texts = sorted({" ".join(t) for t in texts})
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("node", F.encode("text", "utf-8"))
    classes = nd.linked_texts(rows.select("node", "text"), growth=growth)
    got = list(range(len(texts)))
    place = {t: i for i, t in enumerate(texts)}
    for r in classes.collect():
        got[place[bytes(r.node).decode()]] = place[bytes(r.component).decode()]
    assert len(set(got)) < len(texts) and got == all_classes(texts)


def test_packed_signatures_agree_as_whole_ones_do(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = pa.array([" ".join(edited(rng, base, e)) for e in (0, 1, 4, 12, 60)])
    marks = nd.signatures(*nd.shingles(texts), len(texts), nd.BANDS * nd.ROWS)
    packed = nd.band_keys(texts)[1]
    rows = spark.createDataFrame([(i, packed[0].tolist(), p.tolist()) for i, p in enumerate(packed)],
                                 "i int, a array<bigint>, b array<bigint>")
    for r in rows.select("i", nd.agreement("a", "b").alias("share")).collect():
        assert 0 <= r.share - (marks[0] == marks[r.i]).mean() < 0.02


def test_texts_just_below_the_similarity_are_hardly_compared(spark, monkeypatch):
    """Copies of one text that each differ elsewhere resemble each other a little too little."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(200):
        copy = list(original)
        for place in (rng.randrange(10, 70), rng.randrange(80, 140)):
            copy[place] = f"new{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    asked = []

    def counted(df, purpose, write=nd.written):
        out = write(df, purpose)
        if purpose == "pairs":
            asked.append(out.count())
        return out

    monkeypatch.setattr(nd, "written", counted)
    left, right = zip(*((a, b) for i, a in enumerate(texts) for b in texts[:i]))
    alike = nd.weighted_jaccard(pa.array(left), pa.array(right))
    assert ((alike > 0.74) & (alike < nd.SIMILARITY)).mean() > 0.7
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(F.encode("text", "utf-8").alias("node"), "text")
    nd.linked_texts(rows)
    assert 0 < sum(asked) < 5 * len(texts)


def test_parity_sketches_differ_in_no_more_bits_than_texts_in_shingles():
    rng = random.Random(8)
    base = [f"w{rng.randrange(40)}" for _ in range(300)] + ["again"] * 50
    texts = pa.array([" ".join(edited(rng, base, e)[:350 - e]) for e in (0, 1, 3, 9, 40)] + ["too few words", ""])
    owner, items, counts = nd.shingles(texts)
    bits = np.unpackbits(nd.parity_sketches(owner, items, counts, len(texts)).view(np.uint8), axis=1)
    held = [dict(zip(items[owner == i].tolist(), counts[owner == i].tolist())) for i in range(len(texts))]
    for i, a in enumerate(held):
        for j, b in enumerate(held):
            apart = sum(abs(a.get(s, 0) - b.get(s, 0)) for s in {*a, *b})
            flipped = int((bits[i] != bits[j]).sum())
            assert flipped <= apart and (apart - flipped) % 2 == 0 and flipped >= 0.7 * apart
