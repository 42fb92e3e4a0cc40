"""Find and remove passages of at least 200 bytes that occur more than once in a corpus.

A full suffix array takes eight bytes for each byte of text.  Here only some suffixes are
kept: those that start with the smallest hash of 24 bytes within any 200.  Equal passages
contain the same such start at the same place, so no repeat is lost.

1. Every batch of documents gives a sorted array of its sampled starts.  It is merged
   with the arrays of earlier batches to find starts that occur again; arrays of equal
   size are then merged into one, so there are never more than a logarithm of them.
2. Around a start that occurs again, the text of all 200-byte windows that contain it is
   compared.  Equal surroundings are counted before they are compared with others.  If
   too many share a start for one task, hashes of their windows are counted instead.
3. What the repeated windows cover is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeacon.llm.tables import text_key, text_or_empty, written
from carebeacon.llm.words import RollingHash, mix, text_slices, utf8

PASSAGE = 200
START = 24
BATCHES = 3
GROUP = 50_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = pick(out[:-reach], out[reach:]), 2 * reach
    n = len(values) - width + 1
    return pick(out[:n], out[width - reach:width - reach + n])


def window_starts(text: np.ndarray) -> tuple[RollingHash, np.ndarray, np.ndarray]:
    """The hashes of a text, of all its starts, and the start that stands for each window."""
    rolling = RollingHash(text)
    starts = rolling.windows(START)
    return rolling, starts, sliding(starts, PASSAGE - START + 1)


def sampled(text: np.ndarray) -> np.ndarray:
    """The hashes of all places in ``text`` that stand for one of its windows."""
    if len(text) < PASSAGE:
        return np.zeros(0, dtype=np.int64)
    _, starts, chosen = window_starts(text)
    width = PASSAGE - START + 1
    around = np.concatenate([np.zeros(width - 1, np.uint64), chosen, np.zeros(width - 1, np.uint64)])
    return starts[sliding(around, width, np.maximum) == starts].view(np.int64)


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    for a, b in zip(offsets, offsets[1:]):
        yield data[a:b]


def recurring(samples: DataFrame, batches: int = BATCHES) -> DataFrame:
    """The starts that occur more than once in ``samples``, rows of (document, start)."""
    levels: list[tuple[int, DataFrame]] = []
    found = []
    for number in range(batches):
        batch = samples.where(F.pmod("document", F.lit(batches)) == number)
        new = written(batch.groupBy("start").agg(F.count(F.lit(1)).alias("n")), "suffixes")
        found.append(new.where("n > 1").select("start"))
        new = new.select("start")
        found += [new.join(level, "start", "left_semi") for _, level in levels]
        levels.append((1, new))
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, a), (_, b) = levels.pop(), levels.pop()
            levels.append((2 * size, written(a.union(b).distinct(), "suffixes")))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.distinct()


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For runs of windows that share a recurring start: where they begin, and their text.

    A task gives the text of equal surroundings only once."""
    seen: set[int] = set()
    for batch in text_slices(batches):
        node, place, start, content, text = [], [], [], [], []
        for row, data in enumerate(texts_of(batch.column("text"))):
            rolling, _, chosen = window_starts(data)
            edge = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, [len(chosen)]])
            begin, end = edge[:-1], edge[1:] + PASSAGE - 1
            known = batch.column("starts")[row].values.to_numpy().view(np.uint64)
            hit = np.isin(chosen[begin], known)
            begin, end = begin[hit], end[hit]
            keys = zip(chosen[begin].view(np.int64).tolist(), rolling.of(begin, end).view(np.int64).tolist())
            for key, a, b in zip(keys, begin.tolist(), end.tolist()):
                node.append(row)
                place.append(a)
                start.append(key[0])
                content.append(key[1])
                text.append(None if key[0] ^ key[1] in seen else data[a:b].tobytes())
                seen.add(key[0] ^ key[1])
        if len(seen) > 100_000:
            seen.clear()
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(pa.array(node, pa.int64())), pa.array(place, pa.int64()),
             pa.array(start, pa.int64()), pa.array(content, pa.int64()), pa.array(text, pa.binary())],
            ["node", "place", "start", "content", "text"])


def covered(begin: np.ndarray) -> list[dict[str, int]]:
    """Disjoint spans that the passages starting at the sorted places ``begin`` cover."""
    if not len(begin):
        return []
    gap = np.flatnonzero(np.diff(begin) > PASSAGE)
    first, last = np.concatenate([[0], gap + 1]), np.concatenate([gap, [len(begin) - 1]])
    return [{"start": int(a), "end": int(b) + PASSAGE} for a, b in zip(begin[first], begin[last])]


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages of ``texts``: which text each is in, where it begins, and its hash."""
    data, offsets = utf8(texts)
    counts = np.diff(offsets) - PASSAGE + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, place, RollingHash(data).windows(PASSAGE)[offsets[owner] + place]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all surroundings of each start, which come one after another."""
    def compare(group: pa.Table) -> pa.RecordBatch:
        column = {n: group[n].combine_chunks() for n in group.column_names}
        start, n = column["start"].to_numpy(), column["n"].to_numpy()
        owner, place, text = windows_of(column["text"])
        key = mix(text + start[owner].view(np.uint64))
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        again = (times[which] > 1) | (n[owner] > 1)
        owner, place = owner[again], place[again]
        cuts = np.searchsorted(owner, np.arange(len(start) + 1))
        spans = [covered(place[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [column["start"], column["content"], pa.array(spans, _SPANS)], ["start", "content", "spans"])

    rest = None
    for batch in text_slices(batches):
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        start = table["start"].to_numpy()
        last = np.flatnonzero(start != start[-1])
        whole = int(last[-1]) + 1 if len(last) else 0
        if whole:
            yield compare(table.slice(0, whole))
        rest = table.slice(whole)
    if rest is not None and rest.num_rows:
        yield compare(rest)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each passage in the surroundings of a start."""
    for batch in text_slices(batches):
        owner, place, text = windows_of(batch.column("text"))
        own = batch.select(["start", "content", "n"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array(place), pa.array(text.view(np.int64))],
            ["start", "content", "n", "place", "window"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the places of repeated passages into the spans they cover."""
    for batch in batches:
        spans = [covered(np.sort(p.values.to_numpy())) for p in batch.column("places")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("start"), batch.column("content"), pa.array(spans, _SPANS)],
            ["start", "content", "spans"])


def compared(variants: DataFrame) -> DataFrame:
    """(start, content, spans): what repeats in ``variants``, the distinct surroundings of starts.

    The text of at most ``GROUP`` surroundings of a start meets in one task.  Where there is
    more, each passage is a row of its own and only hashes are counted and joined.
    """
    result = "start bigint, content bigint, spans array<struct<start:bigint,end:bigint>>"
    # A run of equal bytes can have surroundings far longer than the usual two passages.
    size = F.greatest(F.count(F.lit(1)), F.sum(F.octet_length("text")) / (2 * PASSAGE))
    crowded = F.broadcast(variants.groupBy("start").agg(size.alias("size")).where(
        F.col("size") > GROUP).select("start"))
    few = variants.join(crowded, "start", "left_anti").repartition("start").sortWithinPartitions(
        "start").mapInArrow(_repeats, result)
    windows = variants.join(crowded, "start", "left_semi").mapInArrow(
        _windows, "start bigint, content bigint, n bigint, place bigint, window bigint")
    again = written(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select(
        "window"), "windows")
    many = windows.join(again, "window").groupBy("start", "content").agg(
        F.collect_list("place").alias("places")).mapInArrow(_joined, result)
    return few.union(many)


def repeated_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(node, spans): by text key, the byte spans covered by passages that occur again."""
    texts = docs.select(text_key(text).alias("node"), text_or_empty(text).alias("text")).where(
        F.octet_length("text") >= PASSAGE).withColumn("document", F.xxhash64("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            starts = pa.array([sampled(t) for t in texts_of(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("document"), starts], ["document", "starts"])

    samples = written(texts.select("document", "text").mapInArrow(
        sample, "document bigint, starts array<bigint>"), "samples").select(
        "document", F.explode("starts").alias("start"))
    hits = samples.join(recurring(samples), "start").groupBy("document").agg(
        F.collect_set("start").alias("starts"))
    around = written(texts.join(hits, "document").select("node", "text", "starts").mapInArrow(
        _surroundings, "node binary, place bigint, start bigint, content bigint, text binary"), "around")
    variants = written(around.groupBy("start", "content").agg(
        F.count(F.lit(1)).alias("n"), F.max("text").alias("text")), "variants")
    places = around.select("node", "place", "start", "content").distinct()
    found = places.join(compared(variants).where(F.size("spans") > 0), ["start", "content"])
    moved = F.transform("spans", lambda s: F.struct(
        (s["start"] + F.col("place")).alias("start"), (s["end"] + F.col("place")).alias("end")))
    return found.groupBy("node").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def cut_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of the text without its repeated passages, and
    ``n_bytes``, ``n_removed`` and ``n_spans`` (columns of these names are replaced).

    All places of a repeated passage are cut, its first one too.  Null texts are empty.
    """
    added = T._parse_datatype_string("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    spans = written(repeated_spans(docs, text).withColumnsRenamed(
        {"node": "__node", "spans": "__spans"}), "spans")
    joined = docs.withColumn("__at", text_key(text)).join(
        spans, F.col("__at") == F.col("__node"), "left").drop("__at", "__node")
    schema = T.StructType([f for f in docs.schema if f.name not in added.names] + list(added))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            kept, sizes = [], []
            for data, spans in zip(texts_of(batch.column(text)), batch.column("__spans").to_pylist()):
                change = np.zeros(len(data) + 1, dtype=np.int32)
                for s in spans or []:
                    change[s["start"]] += 1
                    change[s["end"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept.append(data[~gone].tobytes())
                sizes.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
            new = dict(zip(added.names, [pa.array(kept, pa.binary()), *(
                pa.array([s[i] for s in sizes], pa.int64()) for i in range(3))]))
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

    return joined.mapInArrow(cut, schema)


def passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
