"""Pluggable text encoders and the Spark column that applies them.

An encoder turns a batch of texts into a float matrix, one row per text.  It
runs inside Arrow-batched iterator pandas UDFs, so a model is loaded once per
Python worker and fed whole column batches.  Any object with ``dim`` and
``encode(texts: pandas.Series) -> numpy.ndarray`` can be plugged in, for
example a sentence-embedding network.

The default, ``HashedBagOfWords``, needs no model files.  It lower-cases the
text, takes maximal runs of Unicode letters and digits as tokens, adds 1 at
position ``b`` of a 256-long vector for every token occurrence, where ``b`` is
the first byte of the MD5 digest of the token's UTF-8 bytes, and divides the
vector by its Euclidean length.  Texts without tokens give all zeros.  It only
captures shared vocabulary, so its retrieval quality is far below a trained
sentence encoder; it exists so the pipeline runs anywhere and is reproducible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


class TextEncoder(Protocol):
    dim: int

    def encode(self, texts: pd.Series) -> np.ndarray: ...


class HashedBagOfWords:
    """Length-normalised bag of words hashed into 256 MD5-byte buckets."""

    dim = 256

    def __init__(self) -> None:
        self._buckets: dict[str, int] = {}

    def bucket(self, token: str) -> int:
        b = self._buckets.get(token)
        if b is None:
            b = hashlib.md5(token.encode("utf-8")).digest()[0]
            if len(self._buckets) < 1_000_000:
                self._buckets[token] = b
        return b

    def counts(self, text: str | None) -> np.ndarray:
        out = np.zeros(self.dim, dtype=np.float64)
        if text:
            idx = [self.bucket(t) for t in TOKEN.findall(text.lower())]
            if idx:
                out += np.bincount(np.asarray(idx, dtype=np.int64), minlength=self.dim)
        return out

    def encode(self, texts: pd.Series) -> np.ndarray:
        mat = np.vstack([self.counts(t) for t in texts]) if len(texts) else \
            np.zeros((0, self.dim))
        norms = np.linalg.norm(mat, axis=1, keepdims=True)
        with np.errstate(invalid="ignore", divide="ignore"):
            mat = np.where(norms > 0, mat / np.where(norms > 0, norms, 1.0), 0.0)
        return mat.astype(np.float32)


def embedding_column(text: Column | str, encoder_factory=HashedBagOfWords) -> Column:
    """``array<float>`` embedding of ``text``; ``encoder_factory`` builds the encoder.

    The factory is called once per Python worker task, not per row.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            mat = encoder.encode(texts.where(texts.notna(), None))
            yield pd.Series(list(mat))

    # Marked non-deterministic so that Catalyst never copies the call into a
    # pushed-down filter, which would run the encoder twice per row.
    return embed.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def encode_query(text: str, encoder_factory=HashedBagOfWords) -> list[float]:
    """One query text encoded on the driver (a single short string)."""
    return [float(x) for x in encoder_factory().encode(pd.Series([text]))[0]]
