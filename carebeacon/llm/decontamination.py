"""Find and remove benchmark passages in training documents.

Every task receives the benchmark's texts and hashes their word windows into a set;
it slides over the words of whole documents, looks each window up and compares
the words themselves before a hit counts.  The texts' size is bounded: a larger
benchmark is scanned in several passes, each with a part of it.  The
findings of a pass are written before the next one starts, so that tasks hold one part
at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeacon.llm.tables import written
from carebeacon.llm.words import IS_WORD, LOWER, SLICE_BYTES, Words, hash_words, text_slices, utf8

WINDOW_WORDS = 10
#: Normalised benchmark text that tasks hold at a time; they need about five times as much memory.
BYTES_PER_PASS = 32 << 20

_SPACED = np.where(IS_WORD, LOWER, 0x20).astype(np.uint8)
_FILTER_BITS = 20

#: Hits are spans [start, end) in words; items are the ids with a window in the document.
FINDINGS = "n_words long, hits array<struct<start: long, end: long>>, items array<string>"


def normalised(data: bytes) -> list[bytes]:
    return _SPACED[np.frombuffer(data, dtype=np.uint8)].tobytes().split()


class WindowSet:
    """The hash and place of every window of some benchmark texts, about 20 bytes each.

    ``texts`` are pairs of normalised words, joined by spaces, and the items that have them.  A
    text of fewer than ``window`` words is one window.
    """

    def __init__(self, texts: list[tuple[bytes, list[str]]], window: int) -> None:
        self.texts = texts
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        ends = np.cumsum([0, *(len(t) for t, _ in texts)])
        cuts = np.flatnonzero(np.diff(ends[:-1] // SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            offsets = ends[a:b + 1] - ends[a]
            words = hash_words(np.frombuffer(b"".join(t for t, _ in texts[a:b]), dtype=np.uint8), offsets)
            lengths = np.minimum(words.counts, window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                begin, hashes = words.windows(length)
                owner = np.searchsorted(words.first, begin, side="right") - 1
                own = lengths[owner] == length
                begin, owner = begin[own], owner[own]
                places = [owner + a, words.start[begin] - offsets[owner], words.end[begin + length - 1] - offsets[owner]]
                parts.setdefault(length, []).append((hashes[own], np.array(places, dtype=np.uint32)))
        self.by_length = {}
        for length, found in parts.items():
            hashes, places = (np.concatenate(x, axis=-1) for x in zip(*found))
            order = np.argsort(hashes)
            bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
            bits[hashes & np.uint64(len(bits) - 1)] = True
            self.by_length[length] = hashes[order], bits, places[:, order]

    def search(self, data: np.ndarray, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, length, items) of every window of ``words`` that is in the set."""
        for length, (hashes, bits, places) in self.by_length.items():
            begin, found = words.windows(length)
            maybe = np.flatnonzero(bits[found & np.uint64(len(bits) - 1)])
            at = np.searchsorted(hashes, found[maybe])
            stop = np.searchsorted(hashes, found[maybe], side="right")
            for i, a, b in zip(maybe[at < stop], at[at < stop], stop[at < stop]):
                first = begin[i]
                text = data[words.start[first]:words.end[first + length - 1]].tobytes()
                text = b" ".join(normalised(text))
                for number, start, end in places[:, a:b].T.tolist():
                    same, items = self.texts[number]
                    if same[start:end] == text:
                        yield int(first), length, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(docs: DataFrame, known: dict[bytes, list[str]], window: int, text: str) -> DataFrame:
    """Add the findings of one pass to those that ``docs`` already has."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(list(known.items())))
    found = T._parse_datatype_string(FINDINGS)
    schema = T.StructType([f for f in docs.schema if f.name not in found.names] + list(found))

    def scan(batches):
        windows = WindowSet(pickle.loads(shared.value), window)
        for batch in text_slices(batches, text):
            data, offsets = utf8(batch.column(text))
            words = hash_words(data, offsets)
            old = {n: batch.column(n).to_pylist() for n in ("hits", "items")}
            hits = [[(h["start"], h["end"]) for h in x or []] for x in old["hits"]]
            items = [set(x or []) for x in old["items"]]
            for first, length, ids in windows.search(data, words):
                row = int(np.searchsorted(words.first, first, side="right")) - 1
                begin = first - int(words.first[row])
                hits[row].append((begin, begin + length))
                items[row].update(ids)
            new = {"n_words": pa.array(words.counts, pa.int64()),
                   "hits": pa.array([[{"start": a, "end": b} for a, b in merged(x)] for x in hits],
                                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

    return docs.mapInArrow(scan, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            bytes_per_pass: int = BYTES_PER_PASS, text: str = "text",
                            item: str = "item_id") -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` (existing columns of these names are
    replaced).

    ``hits`` are the word spans covered by any window of the benchmark, ``items`` the
    ids (as strings, sorted) whose windows occur.  Null and empty texts have no words;
    so have benchmark items without a word, which never match.
    """
    none = F.from_json(F.lit("{}"), FINDINGS)
    docs = docs.withColumns({n: none[n] for n in ("n_words", "hits", "items")})
    known: dict[bytes, list[str]] = {}
    size = 0
    for row in benchmark.select(F.col(item).cast("string"), "text").distinct().toLocalIterator():
        words = b" ".join(normalised((row[1] or "").encode()))
        if size and size + len(words) > bytes_per_pass:
            docs, known, size = written(_scan(docs, known, window, text), "benchmark-pass"), {}, 0
        if words:
            known.setdefault(words, []).append(row[0] or "")
            size += len(words)
    return _scan(docs, known, window, text)


def hit_words(hits: str = "hits") -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns."""
    marked = docs.withColumn("__own", F.struct(*docs.columns)).select(
        "__own", F.col(options.get("text", "text")))
    found = find_benchmark_passages(marked, benchmark, **options)
    return found.where(F.size("items") == 0).select("__own.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark)
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit_words() > 0).alias("contaminated"))
