r"""Find personal data in documents, and the words around it that give it away.

E-mail addresses, network addresses, card and phone numbers are found by pattern wherever they
stand.  Taking them out may not be enough: a name or a customer number that keeps turning up
beside one address still tells whose it is.  How much a word near such an entity tells about it
is estimated from the whole corpus: the entity has ``-log p(entity)`` bits of information, of
which the word reveals ``log p(entity, word) / (p(entity) p(word))``.  When less than
``REMAINING`` bits are left, the word is reported as well.  That depends only on how many of the
documents with the word have it near the entity, so copies of a document weigh alike on both
sides.  An estimate needs ``SUPPORT`` different texts.

``sanitise`` replaces entities by their kind, numbers that reveal them by their order of
magnitude, and takes other revealing words out.

Null and empty texts hold nothing.  Equal texts have equal finds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeacon.llm.tables import spread_join, text_key, written
from carebeacon.llm.words import hash_words, text_slices, utf8

KINDS = ("email", "ip", "card", "phone", "term")
NEARBY = 10
SUPPORT = 3
REMAINING = 1.0
FILTER_BITS = 1 << 24
BITMAP_BITS = 1 << 15

SPAN = "struct<kind: int, start: int, end: int>"
NEAR = "struct<entity: string, term: long, start: int, end: int>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# The second choice takes whole numbers out of the way, so that long ones are read once.
ADDRESS = re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")
TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, every second one counting double."""
    double = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data found by pattern, by kind, then start."""
    found = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    for match in ADDRESS.finditer(text):
        if match[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[1].split(".")):
            found.append((1, *match.span()))
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() < least:
                continue
            digits = NOT_DIGITS.sub("", match[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


def surroundings(text: str, spans: list[tuple[int, int, int]], words: int) -> list[tuple[str, str, int, int]]:
    """(entity, term, start, end) for up to ``words`` words on either side of each span."""
    terms = [m.span() for m in TERM.finditer(text)]
    covered = sorted((a, b) for _, a, b in spans)
    free, at = [], 0
    for a, b in terms:
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if at == len(covered) or b <= covered[at][0]:
            free.append((a, b))
    starts = [a for a, _ in free]
    near = []
    for kind, a, b in spans:
        name = text[a:b].lower() if kind < 2 else NOT_DIGITS.sub("", text[a:b])
        i = bisect_left(starts, a)
        near += [(f"{KINDS[kind]} {name}", text[c:d], c, d) for c, d in free[max(i - words, 0):i + words]]
    return near


def _with_entities(docs: DataFrame, text: str, nearby: int) -> DataFrame:
    """``docs`` with ``sure`` and ``near`` in place of ``text``."""
    found = T._parse_datatype_string(f"sure array<{SPAN}>, near array<{NEAR}>")
    schema = T.StructType([f for f in docs.schema if f.name != text] + list(found))
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    place = pa.struct([("entity", pa.string()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            sure = [entities(t) for t in texts]
            near = [surroundings(t, s, nearby) if s else [] for t, s in zip(texts, sure)]
            words = pa.array([n[1] for ns in near for n in ns], pa.string())
            hashes = iter(hash_words(*utf8(words)).hashes.view(np.int64).tolist())
            new = {"sure": pa.array([[dict(zip(("kind", "start", "end"), s)) for s in ss] for ss in sure],
                                    pa.list_(span)),
                   "near": pa.array([[{"entity": e, "term": next(hashes), "start": a, "end": b}
                                      for e, _, a, b in ns] for ns in near], pa.list_(place))}
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

    return docs.mapInArrow(scan, schema)


def _documents_with(terms: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(term, documents): how many ``docs`` have each of ``terms``, and some more terms.

    Tasks get a filter of fixed size that lets few other words pass, so only few are shuffled.
    """
    bit = F.pmod("term", F.lit(FILTER_BITS))
    parts = terms.groupBy(F.floor(bit / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bits")).collect()
    wanted = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for part in parts:
        wanted[part["part"]] = np.frombuffer(part["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.tobytes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(shared.value, dtype=np.uint8), bitorder="little").astype(bool)
        for batch in text_slices(batches, text, 1 << 22):
            words = hash_words(*utf8(batch.column(text)))
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            known = wanted[(words.hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
            row, hashes = row[known], words.hashes[known]
            order = np.lexsort((row, hashes))
            row, hashes = row[order], hashes[order]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            term, count = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count)], ["term", "n"])

    return docs.select(text).mapInArrow(scan, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("documents"))


def _revealing(found: DataFrame, docs: DataFrame, text: str, support: int, remaining: float) -> DataFrame:
    """(node, terms): the spans of words that reveal an entity next to them, by text."""
    near = found.where(F.size("near") > 0)
    pair = F.explode(F.array_distinct(F.transform(
        "near", lambda n: F.struct(n["entity"].alias("entity"), n["term"].alias("term"))))).alias("pair")
    together = written(near.select("node", pair).select("node", "pair.*").groupBy("entity", "term", "node").agg(
        F.count(F.lit(1)).alias("rows")).groupBy("entity", "term").agg(
        F.sum("rows").alias("together"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= support), "pairs")
    counts = _documents_with(together.select("term"), docs, text)
    left = F.log2(F.col("documents") / F.col("together"))
    reveals = together.join(counts, "term").where(left <= remaining).select("entity", "term")
    places = near.dropDuplicates(["node"]).select("node", F.inline("near"))
    return spread_join(places, reveals, ["entity", "term"]).groupBy("node").agg(
        F.collect_set(F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")).alias("terms"))


def find_personal_data(docs: DataFrame, text: str = "text", nearby: int = NEARBY,
                       support: int = SUPPORT, remaining: float = REMAINING) -> DataFrame:
    """``docs`` without ``text`` but with ``sure`` and ``spans``, arrays of (kind, start, end).

    ``sure`` are the finds by pattern, ``spans`` have the revealing words as well; both are in
    order of kind, a position in ``KINDS``, then start.  Existing columns of these names are
    replaced.
    """
    own = [c for c in docs.columns if c not in (text, "sure", "spans")]
    found = written(_with_entities(docs.select(
        F.struct(*own, F.lit(0).alias("_")).alias("own"), text_key(text).alias("node"), text), text, nearby),
        "personal-data")
    terms = _revealing(found, docs, text, support, remaining)
    none = F.array().cast(f"array<{SPAN}>")
    return spread_join(found.drop("near"), terms, ["node"], "left").select(
        *[F.col("own")[c].alias(c) for c in own], "sure",
        F.array_sort(F.concat("sure", F.coalesce("terms", none))).alias("spans"))


def _without(text: str, spans: list[dict]) -> str:
    """``text`` with each span generalised or taken out; of overlapping ones the first counts."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        start, end = span["start"], span["end"]
        if start < at:
            at = max(at, end)
            continue
        value = text[start:end]
        name = KINDS[span["kind"]]
        general = f"[{name}]" if name != "term" else value[0] + "0" * (len(value) - 1) if value.isdigit() else ""
        parts += [text[at:start], general]
        at = end
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with personal data and what reveals it generalised or removed from ``text``."""
    finds = find_personal_data(docs.select(text_key(text).alias("node"), text), text, **options)
    finds = finds.where(F.size("spans") > 0).dropDuplicates(["node"]).select("node", "spans")
    own = F.struct(*[F.col(c) for c in docs.columns if c != text], F.lit(0).alias("_")).alias("own")
    both = spread_join(docs.select(own, text_key(text).alias("node"), F.col(text).alias("text")), finds, ["node"], "left")
    both = both.select("own", "text", "spans")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t if s is None else _without(t, s) for t, s in zip(
                batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(texts, pa.string())], ["own", "text"])

    clean = both.mapInArrow(rewrite, T.StructType(both.schema[:2]))
    return clean.select(*[(F.col("text") if c == text else F.col("own")[c]).alias(c) for c in docs.columns])


def rendered(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number and places of personal data in it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def count(kind: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(rendered(F.col("sure")), 256).alias("base_sha256"),
        rendered(F.col("spans")).alias("spans"))
