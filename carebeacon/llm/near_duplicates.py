"""Group near-duplicate documents by weighted MinHash over five-word shingles.

A document is the multiset of its shingles.  Its signature follows a Poisson process
over each shingle's weight, cut into the intervals [0, 1), [1, 2), [2, 4), ...: points
arrive in order of time, each belongs to one signature component, and the earliest
point below the document's weight wins the component.  Frequent shingles cost the
logarithm of their count, and two documents agree in a component with a probability of
their weighted Jaccard similarity, the overlap of the multisets over their union.

Signatures are cut into bands, and texts that share one may be near copies.  Within such a group
texts take turns to be compared with those behind them, shingle by shingle, best-connected ones
first: in a group of edited copies that is the original or close to it.  After each turn all
that is linked becomes one class, and later turns only compare texts whose classes still differ,
those of settled classes included.  So no link between classes is lost, while most pairs of a
large group are never looked at.  Nor are pairs compared whose whole signatures agree too little
for the similarity asked for, by ``SURE`` standard deviations, or whose parity sketches differ in
more bits than the shingle multisets of similar texts can.  The sketches never rule out a link, and
up to about a thousand words few other pairs get past them, however many texts of a group are almost similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeacon.llm.components import connected_components
from carebeacon.llm.tables import spread_join, text_key, text_or_empty, written
from carebeacon.llm.words import hash_words, mix, text_slices, utf8

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 7
ARRIVALS = 1 << 14
SURE = 3.75
#: Of each signature component a byte is kept, seven in a number, to compare whole signatures.
MARKS = 7
#: Bits of a parity sketch.
PARITY_BITS = 2048

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, ...]:
    """(text, shingle, count) of all texts, sorted by text and shingle.

    A text of fewer than ``length`` words is one shingle; one without words has none.
    """
    words = hash_words(*utf8(texts))
    begin, hashes = words.windows(length)
    owner = np.searchsorted(words.first, begin, side="right") - 1
    for i in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        few = words.hashes[words.first[i]:words.first[i + 1]]
        value = mix((few * _GOLDEN ** np.arange(1, len(few) + 1, dtype=np.uint64)).sum(keepdims=True))
        owner, hashes = np.append(owner, i), np.append(hashes, value)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int,
               size: int) -> np.ndarray:
    """The earliest arrival per component, ``texts`` rows of ``size``; NaN without items."""
    first = np.full(texts * size, np.inf)
    weight = np.bincount(owner, counts, texts)
    level = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    rows = np.repeat(np.arange(len(items)), level + 1)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    low = np.where(step > 0, 1 << np.maximum(step - 1, 0), 0)
    width = np.maximum(low, 1)
    seed = mix(items[rows] + step.astype(np.uint64) * _GOLDEN)
    doc, most = owner[rows], counts[rows]

    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    time = np.zeros(len(rows))
    todo = np.arange(len(rows))
    draw = np.zeros(len(rows), dtype=np.uint64)
    while len(todo):
        live = todo
        while len(live):
            # Short texts need many arrivals of few shingles, so draw several at a time.
            ahead = max(1, ARRIVALS // len(live))
            steps = draw[live][:, None] + np.arange(1, ahead + 1, dtype=np.uint64)
            h = mix(seed[live][:, None] + steps * _GOLDEN)
            gaps = np.empty((len(live), ahead + 1))
            gaps[:, 0] = time[live]
            gaps[:, 1:] = np.log(((h >> np.uint64(11)) + 0.5) / 2.0 ** 53) / -width[live][:, None]
            times = np.cumsum(gaps, axis=1)[:, 1:]
            again = mix(h + _GOLDEN)
            place = (again >> np.uint64(32)) * width[live].astype(np.uint64)[:, None] >> np.uint64(32)
            component = ((again & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            hit = low[live][:, None] + place.astype(np.int64) < most[live][:, None]
            np.minimum.at(first, (doc[live][:, None] * size + component)[hit], times[hit])
            draw[live], time[live] = steps[:, -1], times[:, -1]
            live = live[times[:, -1] <= until[doc[live]]]
        worst = first.reshape(texts, size).max(axis=1)
        late = (worst > until) & (weight > 0)
        until[late] *= 1.5
        todo = todo[late[doc[todo]]]
    first[np.repeat(weight == 0, size)] = np.nan
    return first.reshape(texts, size)


def parity_sketches(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """``PARITY_BITS`` bits per text, each telling whether an odd number of shingles fell on it.

    One shingle more or less flips one bit, so two sketches never differ in more bits than the
    multisets do in shingles.
    """
    rows = np.repeat(np.arange(len(items)), counts)
    copy = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    bit = mix(items[rows] + copy.astype(np.uint64) * _GOLDEN) % np.uint64(PARITY_BITS)
    words = np.zeros(texts * (PARITY_BITS // 64), dtype=np.uint64)
    place = owner[rows] * (PARITY_BITS // 64) + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(words, place, np.uint64(1) << (bit & np.uint64(63)))
    return words.view(np.int64).reshape(texts, -1)


def band_keys(texts: pa.Array, bands: int = BANDS,
              rows: int = ROWS) -> tuple[list[np.ndarray | None], np.ndarray]:
    """One key per band for every text, None for a text without words, and a byte of each
    signature component, packed."""
    marks = signatures(*shingles(texts), len(texts), bands * rows)
    words = marks.view(np.uint64)
    short = (mix(words) & np.uint64(0xFF)).reshape(len(texts), -1, MARKS)
    packed = (short << (np.arange(MARKS, dtype=np.uint64) * np.uint64(8))).sum(axis=2)
    words = words.reshape(len(texts), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands)).copy()
    for r in range(rows):
        keys = mix(keys * _GOLDEN + words[:, :, r])
    return [None if np.isnan(m[0]) else k for m, k in zip(marks, keys.view(np.int64))], packed.view(np.int64)


def weighted_jaccard(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Overlap of the shingle multisets of each pair of texts over their union."""
    n = len(a)
    owner, items, counts = shingles(pa.concat_arrays([a, b]))
    pair = owner % n
    order = np.lexsort((items, pair))
    pair, items, counts = pair[order], items[order], counts[order]
    same = np.flatnonzero((pair[1:] == pair[:-1]) & (items[1:] == items[:-1]))
    both = np.bincount(pair[same], np.minimum(counts[same], counts[same + 1]), n)
    total = np.bincount(pair, counts, n) - both
    return both / np.maximum(total, 1)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        keys, marks = band_keys(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(keys, pa.list_(pa.int64())),
             pa.array(list(marks), pa.list_(pa.int64()))], ["node", "keys", "marks"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        owner, items, counts = shingles(batch.column("text"))
        parity = parity_sketches(owner, items, counts, batch.num_rows)
        weight = np.bincount(owner, counts, batch.num_rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(list(parity), pa.list_(pa.int64())), pa.array(weight)],
            ["node", "parity", "weight"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        alike = weighted_jaccard(*(batch.column(c).cast(pa.large_string()) for c in ("text", "other")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(alike)], ["a", "b", "similarity"])


def agreement(a: str, b: str) -> Column:
    """The share of signature components in which two texts agree, from their packed bytes."""
    low, high = F.lit(0x7F7F7F7F7F7F7F), F.lit(0x80808080808080)

    def unequal(x: Column, y: Column) -> Column:
        # The high bit of a byte ends up set unless the two bytes are equal.
        differ = x.bitwiseXOR(y)
        return F.bit_count((differ.bitwiseAND(low) + low).bitwiseOR(differ).bitwiseAND(high))

    return 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda n, x: n + x) / (BANDS * ROWS)


def may_be_alike(a: str, b: str, similarity: float) -> Column:
    """Whether the sketches of two texts allow for a ``similarity``."""
    flipped = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                          F.lit(0), lambda n, x: n + x)
    # Similar multisets differ in at most this share of their shingles; the rest is for rounding.
    most = (1 - similarity) / (1 + similarity) * (F.col(f"{a}.weight") + F.col(f"{b}.weight")) + 0.001
    least = similarity - SURE * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5
    return (flipped <= most) & (agreement(f"{a}.marks", f"{b}.marks") >= least)


def linked_texts(texts: DataFrame, similarity: float = SIMILARITY, growth: int = 16) -> DataFrame | None:
    """(node, component) for the distinct texts, rows of (node, text), that have near copies.

    All near copies that share a band are in one component.  ``growth`` times as many texts of
    each group take their turn in every round.  None if there are no near copies.
    """
    banded = written(texts.mapInArrow(_banded, "node binary, keys array<bigint>, marks array<bigint>"), "bands")
    members = banded.select("node", F.explode("keys").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(members.join(shared, "bucket"), "buckets")
    if not members.limit(1).count():
        return None
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    used = written(texts.join(company, "node", "left_semi").dropDuplicates(["node"]), "texts")
    parity = used.mapInArrow(_sketched, "node binary, parity array<bigint>, weight bigint")
    marks = banded.join(company, "node").groupBy("node", "company").agg(F.first("marks").alias("marks"))
    nodes = written(marks.join(parity, "node").select(
        "node", "company", F.struct("marks", "parity", "weight").alias("sketch")), "nodes")
    turn = Window.partitionBy("bucket").orderBy(F.desc("company"), F.desc("node"))
    tasks = texts.sparkSession.sparkContext.defaultParallelism * 4
    members = written(members.join(nodes, "node").select(
        "bucket", "node", "size", "sketch", F.row_number().over(turn).alias("turn"), F.col("node").alias("class")), "members")
    links = compared = classes = None
    done, until = 0, 1
    while members.limit(1).count():
        heads = members.where((F.col("turn") > done) & (F.col("turn") <= until)).select(
            "bucket", *[F.col(c).alias(f"a_{c}") for c in ("node", "turn", "class", "sketch")])
        pairs = spread_join(members, heads, ["bucket"], tasks=tasks).where(
            (F.col("turn") > F.col("a_turn")) & (F.col("class") != F.col("a_class"))
            & may_be_alike("sketch", "a_sketch", similarity)).select(
            F.col("a_node").alias("a"), F.col("node").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        sides = written(pairs, "pairs").join(used.withColumnsRenamed({"node": "b", "text": "other"}), "b").join(
            used.withColumnRenamed("node", "a"), "a").select("a", "b", "text", "other")
        scored = written(sides.mapInArrow(_compared, "a binary, b binary, similarity double"), "scored")
        found = scored.where(F.col("similarity") >= similarity).select("a", "b")
        links = found if links is None else links.union(found)
        compared = scored.select("a", "b") if compared is None else compared.union(scored.select("a", "b"))
        if found.limit(1).count():
            classes = connected_components(links)
            members = members.join(classes, "node", "left").withColumn(
                "class", F.coalesce("component", "class")).drop("component")
        done, until = until, until * growth
        apart = members.groupBy("bucket").agg(F.min("class").alias("one"), F.max("class").alias("other"))
        members = written(members.where(F.col("size") > done + 1).join(
            apart.where("one != other").select("bucket"), "bucket"), "members")
    return classes


def near_duplicate_classes(docs: DataFrame, text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """(node, component) for the texts that have near copies, by text key.

    Equal texts share a key and are one node; null counts as the empty text.  Texts
    without words have no near copies.
    """
    texts = docs.select(text_key(text).alias("node"), text_or_empty(text).alias("text"))
    classes = linked_texts(texts, similarity)
    return docs.sparkSession.createDataFrame([], "node binary, component binary") if classes is None else classes


def document_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """(key, node, class, first): each document's class and the document that leads it.

    Copies and near copies of one another share a class.  Its leader ``first`` is the
    (key, node) with the smallest key; null keys come first.
    """
    classes = near_duplicate_classes(docs, text, similarity)
    keyed = docs.select(key, text_key(text).alias("node"))
    marked = written(keyed.join(classes, "node", "left").select(
        key, "node", F.coalesce("component", "node").alias("class")), "classes")
    leaders = marked.groupBy("class").agg(F.min(F.struct(key, "node")).alias("first"))
    return marked.join(leaders, "class")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with its own columns: the one with the smallest key.

    A row that repeats both key and text of the one kept is a copy too and goes.
    """
    leaders = written(document_classes(docs, key, text, similarity).where(
        F.col("first") == F.struct(key, "node")).groupBy("node", F.col(key).alias("__key")).agg(
        F.count(F.lit(1)).alias("__rows")).withColumnRenamed("node", "__node"), "leaders")
    keyed = docs.withColumn("__at", text_key(text))

    def kept(some: DataFrame) -> DataFrame:
        return keyed.join(some, (F.col("__at") == F.col("__node"))
                          & F.col(key).eqNullSafe(F.col("__key")), "left_semi")

    repeated = leaders.where("__rows > 1")
    out = kept(leaders.where("__rows = 1"))
    if repeated.limit(1).count():
        out = out.union(kept(repeated).dropDuplicates(["__at", key]))
    return out.select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its copies and near copies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return document_classes(docs).select("doc_id", F.col("first.doc_id").alias("class_id"))
