"""Personal data in texts made up for the test; names, addresses and numbers are invented."""

from __future__ import annotations

import random
import re

import pytest

from carebeacon.llm import personal_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """Finds by the plain patterns, each tried at every place."""
    def spans(pattern, good):
        return [m.span() for m in re.finditer(pattern, text) if good(m[0], re.sub("[^0-9]", "", m[0]))]

    found = {
        "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": spans(r"[0-9]+(\.[0-9]+){3}", lambda m, d: all(int(p) < 256 for p in m.split("."))),
        "card": spans(r"[0-9]([ -]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": spans(r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)}
    return [(kind, *span) for kind, all_of_it in found.items() for span in all_of_it]


@pytest.mark.parametrize("seed", range(4))
def test_patterns_find_what_a_plain_search_finds(seed):
    rng = random.Random(seed)
    parts = ["a", "b.c", "@", ".", "1", "23", "256", "007", "+", "-", " ", "(", "_", "%", "4111111111111111", ".1", "é"]
    for _ in range(8000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 18)))
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.entities(text)] == by_pattern(text)


@pytest.fixture(scope="module")
def letters(spark):
    """Zorb's address next to their name and number in five of forty letters, and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    rows = [(i, f"{prose(30)} Zorbanski 7781 zorb@example.org {prose(30)}" if i % 8 == 0 else prose(60), "own")
            for i in range(40)]
    rows += [(100, None, "own"), (101, "", "own"), (102, "Zorbanski", "own"), (None, rows[0][1], None),
             (None, rows[0][1], None), (103, f"rare words beside once@example.org {prose(30_000)}", "own")]
    return spark.createDataFrame(rows, "doc_id int, text string, spans string").repartition(4).cache()


def test_words_that_give_an_entity_away_are_found(letters):
    found = personal_data.find_personal_data(letters)
    assert found.columns == ["doc_id", "sure", "spans"] and found.count() == letters.count()
    texts = {r.doc_id: r.text for r in letters.collect()}
    got = {r.doc_id: {texts[r.doc_id][s["start"]:s["end"]] for s in r.spans} for r in found.collect() if r.spans}
    zorb = {"Zorbanski", "7781", "zorb@example.org"}
    assert got == {i: zorb for i in (0, 8, 16, 24, 32, None)} | {103: {"once@example.org"}}


def test_sanitised_text_holds_neither_entities_nor_what_reveals_them(letters):
    clean = personal_data.sanitise(letters)
    assert clean.columns == letters.columns and clean.count() == letters.count()
    before = {r.doc_id: r.text for r in letters.collect()}
    for row in clean.collect():
        want = (before[row.doc_id] or "").replace("Zorbanski 7781 zorb@example.org", " 7000 [email]")
        want = want.replace("once@example.org", "[email]")
        assert (row.text or "") == want
    assert personal_data.sanitise(letters.limit(0)).count() == 0
