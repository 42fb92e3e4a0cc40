"""Score documents for toxicity with subword embeddings and a linear softmax.

A text is the bag of the character n-grams of its words, spaces at the word's ends
included.  Each n-gram has an embedding, found by hash; their average goes into a
softmax over the classes.  Embeddings and softmax are trained together in numpy, so a
misspelt word never seen in training still shares most of its vectors with the
original.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeacon.llm.words import IS_WORD, LOWER, RollingHash, text_slices, utf8

GRAMS = (3, 4)
BUCKET_BITS = 16
#: At most so many training documents with label 0 and label 1.
SAMPLE = (6_000, 2_000)
HOLD_OUT = 5

_SPACED = np.where(IS_WORD, LOWER, 0x20).astype(np.uint8)


def subwords(texts: pa.Array, grams: Sequence[int] = GRAMS):
    """For each n-gram length: where n-grams start, their buckets, and the texts' offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    edge, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = utf8(pc.binary_join_element_wise(edge, texts, edge, space))
    spaced = _SPACED[data]
    spaces = np.zeros(len(spaced) + 1, dtype=np.int32)
    np.cumsum(spaced == 0x20, out=spaces[1:])
    rolling = RollingHash(spaced)
    for n in grams:
        last = max(len(spaced) - n + 1, 0)
        inside = np.flatnonzero(spaces[n - 1:n - 1 + last] == spaces[1:1 + last])
        buckets = rolling.windows(n)[inside] >> np.uint64(64 - BUCKET_BITS) if last else inside
        yield inside, buckets.astype(np.int32), offsets


@dataclass
class ToxicityModel:
    """Per n-gram bucket, what it adds to a text's average log-odds; and the bias."""

    odds: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for inside, buckets, offsets in subwords(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.odds[buckets], dtype=np.float64)])
            at = np.searchsorted(inside, offsets)
            total += np.diff(sums[at])
            n += np.diff(at)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -30, 30)))


def _bags(texts: Sequence[str], per_slice: int = 200) -> list[tuple[np.ndarray, ...]]:
    """(text, bucket, share of the text's n-grams) for every bucket that occurs in a text.

    They stay in slices of texts, so that training needs little memory besides them.
    """
    parts = []
    for at in range(0, len(texts), per_slice):
        part = pa.array(texts[at:at + per_slice], pa.large_string())
        found = [((np.searchsorted(offsets, inside, side="right") - 1) << BUCKET_BITS) | buckets
                 for inside, buckets, offsets in subwords(part)]
        pairs, counts = np.unique(np.concatenate(found), return_counts=True)
        row = pairs >> BUCKET_BITS
        length = np.bincount(row, counts, len(part))
        parts.append(((row + at).astype(np.int32), (pairs % (1 << BUCKET_BITS)).astype(np.uint16),
                      (counts / length[row]).astype(np.float32)))
    return parts


def fit(texts: Sequence[str], labels: Sequence[int], dim: int = 8, steps: int = 30,
        rate: float = 0.5, doubt: float = 20.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by gradient descent with momentum.

    Both classes weigh the same.  An embedding's step is divided by how common its
    n-gram is, and shrinks where the n-gram is in few texts, by half at ``doubt`` texts:
    chance would otherwise decide what rare n-grams of ordinary words mean.
    With two classes the softmax depends on the difference of their weights only, so
    that difference is what is trained.
    """
    label = np.asarray(labels, dtype=np.float32)
    if len(set(label.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32),
                             0.0 if not len(label) else float(label[0] * 20 - 10))
    n, buckets = len(label), 1 << BUCKET_BITS
    bags = _bags(texts)
    seen = sum(np.bincount(bucket, minlength=buckets) for _, bucket, _ in bags).astype(np.float64) ** 2
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (n - label.sum()))
    rng = np.random.default_rng(seed)
    soft, bias = rng.normal(0, 1, dim).astype(np.float32), 0.0
    embed = np.zeros((buckets, dim), dtype=np.float32)
    speed = np.zeros_like(embed)
    usual = sum(np.bincount(bucket, share, buckets) for _, bucket, share in bags) / n
    pace = (seen / (seen + doubt ** 2) / (usual + 1e-7)).astype(np.float32)
    for _ in range(steps):
        votes = embed @ soft
        logits = sum(np.bincount(row, share * votes[bucket], n) for row, bucket, share in bags) + bias
        error = ((1 / (1 + np.exp(-np.clip(logits, -50, 50))) - label) * weight).astype(np.float32)
        pull = sum(np.bincount(bucket, share * error[row], buckets)
                   for row, bucket, share in bags).astype(np.float32)
        speed = 0.9 * speed + (pull * pace)[:, None] * soft
        soft = soft - 0.05 * (embed.T @ pull)
        embed -= rate * speed
        bias -= 0.5 * float(error.sum())
    return ToxicityModel((embed @ soft).astype(np.float32), bias)


def fold(key: str = "doc_id") -> Column:
    """The fold 0 to 4 of a document, from its id alone; fold 0 is held out."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % HOLD_OUT


def training_sample(docs: DataFrame, labels: DataFrame,
                    sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """At most ``sample`` labelled documents of class 0 and class 1, none of them held out.

    Which ones depends on a hash of the id.  Labels that are null or contradict each
    other are not used.
    """
    agreed = labels.where(fold() != 0).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
    picked = [agreed.where(F.col("toxic") == y).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y, most in enumerate(sample)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text"))


def train(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> ToxicityModel:
    rows = training_sample(docs, labels, sample).orderBy("doc_id").toArrow()
    return fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text",
                    name: str = "score") -> DataFrame:
    """``docs`` with ``name``: the model's probability that the whole text is toxic.

    Null and empty texts get the model's bias.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([f for f in docs.schema if f.name != name]
                          + [T.StructField(name, T.DoubleType(), False)])

    def score(batches):
        for batch in text_slices(batches, text):
            scores = pa.array(shared.value.score(batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in schema.names[:-1]), scores], schema.names)

    return docs.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that a model trained on ``labels`` scores below ``threshold``.

    Texts without a word are kept.  So is every document if no toxic ones or no others are
    labelled, as nothing can be learned then.
    """
    model = train(docs, labels)
    if not model.odds.any():
        return docs
    scored = score_documents(docs, model, name="__toxicity")
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
    return scored.where((F.col("__toxicity") < threshold) | wordless).drop("__toxicity")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score by a model that never saw the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
