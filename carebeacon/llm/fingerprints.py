"""Fingerprint documents by winnowing, to tell how much text two of them share.

A text's words, in pieces of at most eight characters, form overlapping runs of five; each
run is hashed, and every window of twelve consecutive hashes contributes its smallest, the
rightmost one on a tie.  Two texts that share sixteen pieces in a row therefore share a
selected hash, while most of what is stored is one hash per six pieces or so.

Where 24 or more characters follow without white space, as in Chinese or in encoded data, a
piece starts at every character.  A shared passage of 39 such characters therefore has
sixteen pieces in common wherever it stands.

A selected hash is a single 64-bit number: the upper 40 bits are the hash and the lower 24
the position of its run, counted in pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"(?=(\S{1,8}))(?:\S{1,8}+(?!\S{16})|\S)"
RUN = 5
WINDOW = 12
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1


def fingerprint(text: Column) -> Column:
    """The selected hashes of ``text`` with their positions, in order; none without words.

    A text with fewer than five pieces is one run, one with fewer than twelve runs one
    window.  Equal texts have equal fingerprints; a null text counts as the empty one.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1))

    def runs(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - RUN, F.lit(0))

        def run(i: Column) -> Column:
            value = F.xxhash64(*[F.get(hashes, i + j) for j in range(RUN)])
            # Later places have smaller low bits, so that the smallest number is the rightmost.
            return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(
                F.lit(_PLACE) - i.cast("long").bitwiseAND(F.lit(_PLACE)))

        return F.transform(F.sequence(F.lit(0), last), run)

    def select(values: Column) -> Column:
        last = F.greatest(F.size(values) - WINDOW, F.lit(0))
        return F.transform(F.sequence(F.lit(1), last + 1),
                           lambda i: F.array_min(F.slice(values, i, F.lit(WINDOW))))

    # One-element arrays keep each step's result, so that it isn't computed at every use.
    hashed = F.array(F.transform(pieces, lambda p: F.xxhash64(p)))
    chosen = F.flatten(F.transform(F.transform(F.filter(hashed, lambda h: F.size(h) > 0), runs), select))
    return F.transform(F.array_distinct(chosen), lambda v: v.bitwiseXOR(F.lit(_PLACE)))


def rendered(prints: Column) -> Column:
    """A fingerprint as text: 16 hex digits per selected hash, the last six its position."""
    return F.array_join(F.transform(prints, lambda v: F.lpad(F.hex(v), 16, "0")), ",")


def likeness(a: Column, b: Column) -> Column:
    """The share of selected hashes that two fingerprints have in common, positions aside:
    1 for equal ones, also for two empty ones, and 0 for texts with nothing in common."""
    def hashes(prints: Column) -> Column:
        return F.array_distinct(F.transform(prints, lambda v: F.shiftright(v, PLACE_BITS)))

    x, y = hashes(a), hashes(b)
    total = F.size(x) + F.size(y)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / total)
