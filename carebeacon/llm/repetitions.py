r"""Find where documents repeat themselves back to back, and keep one round of each repetition.

A run is a longest stretch of words in which words ``period`` apart are equal, at least two
periods and ``LEAST`` words long.  Periods below ``DIRECT`` are found by comparing each word
with the one that many places on.  Longer ones come from string synchronising sets, one for
each power of two: positions chosen by the hashes of the words that follow, so that equal
passages have them at equal places.  Positions with equal surroundings propose their distance
as a period, which an exact comparison of words then confirms and extends.

Text that repeats at a much smaller period has no such positions, as they would be too many.
A run whose whole period is made of such text is the meeting of two shorter-period runs; those
are known by then, and where they meet gives the missing periods.

Words are separated by white space.  Null and empty texts have no words and no runs.  Each
document is looked at whole and by itself, so copies, ties and extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carebeacon.llm.words import mix, text_slices

LEAST = 12
DIRECT = 12

RUNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

_NEVER = np.uint64(2 ** 64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Runs:
    """Confirmed runs as rows of (start, end, period), each stretch with its smallest period."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.found: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        self.found[start, end] = min(period, self.found.get((start, end), period))

    def direct(self, period: int) -> None:
        """All runs of one period."""
        equal = np.zeros(max(len(self.words) - period, 0) + 2, dtype=np.int8)
        equal[1:-1] = self.words[period:] == self.words[:-period]
        change = np.diff(equal)
        start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = stop - start >= period
        for a, b in zip(start[long].tolist(), stop[long].tolist()):
            self.add(a, b + period, period)

    def reach(self, i: int, j: int, step: int) -> int:
        """How many words agree from ``i`` and ``j`` on, going forwards or backwards."""
        total, size = 0, 16
        while True:
            room = len(self.words) - max(i, j) if step > 0 else min(i, j) + 1
            n = min(size, room)
            if n <= 0:
                return total
            if step > 0:
                same = self.words[i:i + n] == self.words[j:j + n]
            else:
                same = self.words[i - n + 1:i + 1][::-1] == self.words[j - n + 1:j + 1][::-1]
            if not same.all():
                return total + int(same.argmin())
            total, size, i, j = total + n, size * 4, i + step * n, j + step * n

    def confirm(self, at: np.ndarray, period: np.ndarray) -> None:
        """Extend each proposal as far as words agree and keep it if it is two periods long."""
        last, until = -1, -1
        for p, i in sorted(set(zip(period.tolist(), at.tolist()))):
            if p == last and i < until:
                continue
            ahead = self.reach(i, i + p, 1)
            behind = self.reach(i - 1, i + p - 1, -1) if i else 0
            last, until = p, i + ahead
            if ahead + behind >= p:
                self.add(i - behind, i + ahead + p, p)

    def rows(self) -> np.ndarray:
        rows = [(a, b, p) for (a, b), p in self.found.items()]
        return np.array(rows, dtype=np.int64).reshape(-1, 3)


def _synchronised(names: np.ndarray, dense: np.ndarray, tau: int) -> np.ndarray:
    """Positions whose own or ``tau``-th next name is the least of the ``tau`` + 1 from there.

    ``names`` are hashes of the ``tau`` words at each position, ``dense`` marks those that
    repeat at a third of ``tau`` or less and are never chosen.
    """
    names = np.where(dense, _NEVER, names)
    least, width = names, 1
    while width < tau:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = names[:-tau], names[tau:]
    least = np.minimum(least[:len(last)], last)
    return np.flatnonzero((least != _NEVER) & ((least == first) | (least == last)))


def _equal_surroundings(at: np.ndarray, names: np.ndarray, tau: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with equal names and a distance of 3 to 6 ``tau``: (first, distance)."""
    order = np.lexsort((at, names))
    at, names = at[order], names[order]
    found = [(at[:0], at[:0])]
    ahead = 1
    while ahead < len(at):
        gap = at[ahead:] - at[:-ahead]
        near = (names[ahead:] == names[:-ahead]) & (gap < 6 * tau)
        if not near.any():
            break
        far = near & (gap >= 3 * tau)
        found.append((at[:-ahead][far], gap[far]))
        ahead += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _meetings(runs: np.ndarray, words: np.ndarray, tau: int) -> tuple[np.ndarray, np.ndarray]:
    """Periods of 3 to 6 ``tau`` that arise where two runs of one much smaller period meet."""
    dense = runs[(3 * runs[:, 2] <= tau) & (runs[:, 1] - runs[:, 0] >= 3 * tau)]
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    at, period = [], []
    for (a, b, q), (c, d, other) in zip(dense[:-1].tolist(), dense[1:].tolist()):
        if q != other or c > b:
            continue
        # Where the second run's words last occur in the first fixes the period up to multiples of q.
        wanted, before = words[b:b + q].tobytes(), words[b - 2 * q:b].tobytes()
        place = before.find(wanted)
        while place % words.itemsize and place >= 0:
            place = before.find(wanted, place + 1)
        if place < 0:
            continue
        shift = 2 * q - place // words.itemsize
        first = shift + -(-(3 * tau - shift) // q) * q
        for p in range(first, min(6 * tau - 1, b - a, d - c) + 1, q):
            at.append(b - p)
            period.append(p)
    return np.array(at, dtype=np.int64), np.array(period, dtype=np.int64)


def find_runs(words: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """Runs of ``words``, numbers that are equal for equal words: rows of (start, end, period).

    No text in ``words`` is longer than ``longest``, which bounds the periods looked for.
    """
    runs = _Runs(words)
    for period in range(1, min(DIRECT - 1, longest // 2) + 1):
        runs.direct(period)
    names, tau = mix(words.astype(np.uint64) + _ODD), 1
    while 6 * tau <= longest:
        if 3 * tau >= DIRECT:
            known = runs.rows()
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            inner = known[(3 * known[:, 2] <= tau) & (known[:, 1] - known[:, 0] >= tau)]
            np.add.at(edge, inner[:, 0], 1)
            np.add.at(edge, inner[:, 1] - tau + 1, -1)
            at = _synchronised(names, np.cumsum(edge)[:len(names)] > 0, tau)
            at = at[at + tau < len(names)]
            pairs = _equal_surroundings(at, mix(names[at] * _ODD + names[at + tau]), tau)
            met = _meetings(known, words, tau)
            runs.confirm(np.concatenate([pairs[0], met[0]]), np.concatenate([pairs[1], met[1]]))
        names = mix(names[:-tau] * _ODD + names[tau:])
        tau *= 2
    found = runs.rows()
    found = found[found[:, 1] - found[:, 0] >= np.maximum(least, 2 * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, and how many words lie before each text's end, from 0."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    counts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    ends = np.cumsum(np.concatenate([[0], pc.list_value_length(lists).to_numpy(zero_copy_only=False)]))
    return words.filter(real), counts[ends.astype(np.int64)]


def describe(texts: pa.Array, least: int = LEAST) -> list[pa.Array]:
    """The columns of ``RUNS`` for each text."""
    words, ends = _split(texts)
    counts = np.diff(ends)
    codes = pc.dictionary_encode(words).indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # A word of its own behind each text keeps runs from crossing into the next one.
    row = np.repeat(np.arange(len(texts)), counts)
    line = np.empty(len(codes) + len(texts), dtype=np.int64)
    line[np.arange(len(codes)) + row] = codes
    line[ends[1:] + np.arange(len(texts))] = np.arange(-len(texts), 0)
    runs = find_runs(line, int(counts.max(initial=0)), least)

    text = np.searchsorted(ends[1:] + np.arange(len(texts)), runs[:, 0])
    starts = runs[:, 0] - ends[text] - text
    edge = np.zeros(len(line) + 1, dtype=np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    keep = np.cumsum(edge)[np.arange(len(codes)) + row] == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    lists = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), words.filter(pa.array(keep)))
    structs = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), structs),
            pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())]


def with_runs(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` by start, then period, and ``collapsed``.

    ``collapsed`` holds the words outside runs and those of each run's first round, one space
    apart.  Existing columns of these names are replaced.
    """
    found = T._parse_datatype_string(RUNS)
    schema = T.StructType([f for f in docs.schema if f.name not in found.names] + list(found))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            new = dict(zip(found.names, describe(batch.column(text), least)))
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

    return docs.mapInArrow(scan, schema)
