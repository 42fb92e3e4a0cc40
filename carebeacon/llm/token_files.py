"""Store a tokenized corpus as compressed token ids, and read it back.

Ids are written in order of document as a Parquet table of segments.  A segment holds
the ids of some documents, end to end, in blocks of 128: the block's smallest id is
subtracted, the rest packed at the width that 90 of 100 ids need, and the high bits of the
others kept in a list of exceptions (patched frame of reference).  Every segment indexes
where its blocks and documents start, so a reader can unpack any of them alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeacon.llm.tables import text_key
from carebeacon.llm.words import text_slices
from carebeacon.session import fresh_dir

BLOCK = 128
WITHIN_WIDTH = 0.9
SEGMENT_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000
#: Signs that are tokens of their own after a letter, at the end of a word.
MARKS = (".", ",")
#: Not the capital I with a dot, which ends in a combining dot once lowered.
LETTER = r"[^\x{130}\PL]"
END_ID = 2

_HEAD = 6
SEGMENTS = ("part int, segment int, doc_ids array<bigint>, lengths array<int>, n_ids bigint, "
            "blocks array<int>, packed binary")


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed bytes of unsigned 32-bit ``ids``, and the offset of every block in them.

    A block is: its minimum (4 bytes), width (1), number of exceptions (1), the low bits of
    128 ids, the exceptions' places (1 byte each) and their high bits (4 bytes each).
    """
    n = -(-len(ids) // BLOCK)
    rows = np.full(n * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(n, BLOCK)
    low = rows.min(axis=1, initial=2 ** 32 - 1)
    rows = rows - low[:, None]
    at = int(BLOCK * WITHIN_WIDTH)
    width = _bit_length(np.partition(rows, at, axis=1)[:, at])
    high = (rows.astype(np.uint64) >> width.astype(np.uint64)[:, None]).astype("<u4")
    odd = np.count_nonzero(high, axis=1)
    sizes = _HEAD + BLOCK // 8 * width + 5 * odd
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(n, 4)
    out[starts + 4], out[starts + 5] = width, odd
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        bits = (rows[same][:, :, None] >> np.arange(w, dtype=np.uint32)) & 1
        out[starts[same][:, None] + _HEAD + np.arange(BLOCK // 8 * w)] = np.packbits(
            bits.astype(np.uint8).reshape(len(same), -1), axis=1)
    block, place = np.nonzero(high)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(odd) - odd, odd)
    patches = starts[block] + _HEAD + BLOCK // 8 * width[block]
    out[patches + rank] = place
    out[(patches + odd[block] + 4 * rank)[:, None] + np.arange(4)] = \
        high[block, place].view(np.uint8).reshape(-1, 4)
    return out, starts.astype(np.int32)


def unpack(packed: np.ndarray, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of the blocks at ``starts``; ``n_ids`` cuts off what fills the last block."""
    n = len(starts)
    starts = starts.astype(np.int64)
    low = np.ascontiguousarray(packed[starts[:, None] + np.arange(4)]).view("<u4").reshape(n, 1)
    width, odd = packed[starts + 4].astype(np.int64), packed[starts + 5].astype(np.int64)
    rows = np.zeros((n, BLOCK), dtype=np.uint32)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        bits = np.unpackbits(packed[starts[same][:, None] + _HEAD + np.arange(BLOCK // 8 * w)], axis=1)
        rows[same] = bits.reshape(-1, BLOCK, w) @ (np.uint32(1) << np.arange(w, dtype=np.uint32))
    block = np.repeat(np.arange(n), odd)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(odd) - odd, odd)
    patches = starts[block] + _HEAD + BLOCK // 8 * width[block]
    high = np.ascontiguousarray(
        packed[(patches + odd[block] + 4 * rank)[:, None] + np.arange(4)]).view("<u4").reshape(-1)
    rows[block, packed[patches + rank]] += (high.astype(np.uint64) << width[block].astype(
        np.uint64)).astype(np.uint32)
    return (rows + low).reshape(-1)[:n_ids]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of runs that start at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(lengths.sum())) + np.repeat(starts - ends + lengths, lengths)


class WordwiseTokenizer:
    """A tokenizer that drops case and white space, applied to each distinct word once.

    Words are what ASCII white space separates, less a mark at the end.  The ids of recent
    words are kept.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        """Know nothing but no word and the two marks; word i has the ids from ``bounds[i]`` on."""
        self.words = pa.array([], pa.large_string())
        self.bounds, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)
        self._learn(pa.array(["", *MARKS], pa.large_string()), alone=True)

    def _learn(self, words: pa.Array, alone: bool) -> None:
        """Encode new words, each ``alone`` or many at a time; alphabetic ones are never split."""
        words = words.to_pylist()
        runs = [[w] for w in words] if alone else [words[i:i + 1000] for i in range(0, len(words), 1000)]
        learned, lengths, ids, failed = [], [], [], []
        for run, e in zip(runs, self.tokenizer.encode_batch(list(map(" ".join, runs)), add_special_tokens=False)):
            counts = [len(e.ids)] if alone else np.bincount(np.array(e.word_ids), minlength=len(run))
            if len(counts) == len(run):
                learned += run
                lengths.append(counts)
                ids.append(e.ids)
            else:
                failed += run
        self.words = pa.concat_arrays([self.words, pa.array(learned, pa.large_string())])
        ends = np.cumsum(np.fromiter(chain.from_iterable(lengths), dtype=np.int64)) + len(self.ids)
        self.bounds = np.concatenate([self.bounds, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), dtype=np.uint32)])
        if failed:
            self._learn(pa.array(failed, pa.large_string()), alone=True)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where ``words`` stand among the known ones, new words being learned first."""
        places = pc.index_in(words, value_set=self.words)
        known = len(self.words)
        missing = words.filter(places.is_null())
        if len(missing):
            new = missing.unique()
            letters = pc.match_substring_regex(new, f"^{LETTER}+$")
            self._learn(new.filter(letters), alone=False)
            self._learn(new.filter(pc.invert(letters)), alone=True)
            learned = pc.index_in(missing, value_set=self.words.slice(known))
            places = pc.replace_with_mask(places, places.is_null(), pc.add(learned, pa.scalar(known, pa.int32())))
        return places.to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end with ``end_id`` after each text, and each text's number of ids."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        distinct = pc.ascii_lower(words.dictionary)
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        # A single mark after a letter at a word's end is a token of its own.
        marked = pc.match_substring_regex(distinct, f"{LETTER}[{''.join(MARKS)}]$")
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(distinct, 0, -1), distinct)
        mark = np.zeros(len(distinct), dtype=np.int64)
        for place, sign in enumerate(MARKS, 1):
            mark[pc.and_(marked, pc.ends_with(distinct, sign)).to_numpy(zero_copy_only=False)] = place
        parts = np.column_stack([self._places(stems), mark]).reshape(-1)
        sizes = np.diff(self.bounds)[parts]
        flat = self.ids[_runs(self.bounds[parts], sizes)]
        length = sizes.reshape(-1, 2).sum(axis=1)
        code = words.indices.to_numpy(zero_copy_only=False)
        per_word = length[code]
        source = _runs((np.cumsum(length) - length)[code], per_word)
        bounds = np.concatenate([[0], np.cumsum(per_word)])[np.cumsum(
            np.concatenate([[0], pc.list_value_length(split).to_numpy(zero_copy_only=False)]))]
        counts = np.diff(bounds)
        out = np.full(len(source) + len(texts), end_id, dtype=np.uint32)
        out[np.arange(len(source)) + np.repeat(np.arange(len(texts)), counts)] = flat[source]
        return out, counts + 1


@lru_cache(maxsize=1)
def wordwise_tokenizer(definition: str) -> WordwiseTokenizer:
    """This process's tokenizer, so that the words of one task are known to the next."""
    return WordwiseTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer: str | Path, path: str, end_id: int = END_ID) -> None:
    """Encode the whole texts of ``docs`` and write them to the new table ``path`` in order of id.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops case and white space
    and splits words from punctuation.
    Null texts are empty; every document ends with ``end_id``.  Documents without an id come
    first, and those that share one are in order of a hash of their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = wordwise_tokenizer(shared.value), TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, most=SEGMENT_BYTES)):
            ids, lengths = words.encode(batch.column("text"), end_id)
            packed, blocks = pack(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                pa.array([batch.column("doc_id")], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([len(ids)], pa.int64()),
                pa.array([blocks], pa.list_(pa.int32())), pa.array([packed.tobytes()], pa.binary()),
            ], ["part", "segment", "doc_ids", "lengths", "n_ids", "blocks", "packed"])

    ordered = docs.select("doc_id", "text", text_key().alias("node")).repartitionByRange(
        "doc_id", "node").sortWithinPartitions("doc_id", "node").select("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: id, place of its first id in the corpus, number of ids
    and their checksum as little-endian unsigned 32-bit integers."""
    segments = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row] for n in batch.schema.names}
                lengths, blocks = (one[n].values.to_numpy() for n in ("lengths", "blocks"))
                packed = np.frombuffer(one["packed"].as_buffer(), dtype=np.uint8)
                ids = unpack(packed, blocks, one["n_ids"].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(lengths, dtype=np.int64)
                crc = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), one["part"].as_py()), pa.int32()),
                    pa.array(np.full(len(ends), one["segment"].as_py()), pa.int32()),
                    one["doc_ids"].values, pa.array(ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(crc, pa.int64()),
                ], ["part", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"])

    documents = segments.mapInArrow(decode, "part int, segment int, doc_id bigint, offset bigint, "
                                            "n_tokens bigint, ids_crc32 bigint")

    def before(window: Window, column: str):
        rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", before(Window.orderBy("part"), "ids").alias("part_start"))
    starts = segments.select("part", "segment", before(
        Window.partitionBy("part").orderBy("segment"), "n_ids").alias("start")).join(parts, "part")
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("start") + F.col("offset")).alias("start"),
        "n_tokens", "ids_crc32")


def token_corpus(spark: SparkSession, data_dir: str, tokenizer: str | Path | None = None) -> DataFrame:
    """Write all documents as token files and describe each as it reads back from them.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    path = fresh_dir(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, tokenizer or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_digests(spark, path)
