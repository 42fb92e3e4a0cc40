"""Note index, cosine distance and nearest-note retrieval.

The note index is a table with one row per note: id, text, embedding and
rendered metadata.  Retrieval is an exact scan: the query is encoded once,
each note's cosine distance is a column expression, and

* a global top-k is a ``TakeOrderedAndProject`` (each task keeps its best k);
* a per-patient top-k is ``row_number() <= k`` over ``patient_id``, which
  Spark plans as a ``WindowGroupLimit`` on both sides of the shuffle, so a
  patient with a huge number of notes sends at most k rows per task.

The dot product only touches the query's non-zero positions (a sparse query
from a bag of words has a few dozen), written as plain arithmetic so it stays
in generated code; the note's norm is one array aggregate.  Distances are in
double.  Zero vectors have no distance and are never ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebeacon.functions.encoder import HashedBagOfWords, embedding_column
from carebeacon.functions.text import or_empty, render_timestamp
from carebeacon.operators.lookups import counted_broadcast

INDEX_COLUMNS = ("note_id", "note_text", "embedding", "patient_id", "encounter_id",
                 "note_date", "note_type", "author_role")


def unique_notes(notes: DataFrame) -> DataFrame:
    """Notes with text, one stored version per note_id: that of the earliest load.

    Rows without a load time count as loaded first.  An index that grows load by load
    keeps the same versions, as it never changes a note it holds.

    Ids stored more than once are found from the id column alone and are few, so only
    their rows are shuffled; the texts of all others stay where they were read.
    """
    ids = notes.groupBy("note_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("note_id")
    repeated = counted_broadcast(ids)
    with_text = notes.where(F.col("note_text").isNotNull())
    version = F.struct("created_at", F.xxhash64("note_text").alias("tie"),
                       F.struct(*notes.columns).alias("row"))
    first = with_text.join(repeated, "note_id", "left_semi").groupBy("note_id").agg(
        F.min(version)["row"].alias("row")).select("row.*")
    return with_text.join(repeated, "note_id", "left_anti").select(*notes.columns).unionByName(first)


def rendered_notes(notes: DataFrame) -> DataFrame:
    """Notes with their metadata rendered as text, the empty text for NULL."""
    return notes.select(
        "note_id", "note_text",
        or_empty(F.col("patient_id")).alias("patient_id"),
        or_empty(F.col("encounter_id")).alias("encounter_id"),
        or_empty(render_timestamp(F.col("note_date"))).alias("note_date"),
        or_empty(F.col("note_type")).alias("note_type"),
        or_empty(F.col("author_role")).alias("author_role"),
    )


def index_rows(notes: DataFrame, encoder_factory=HashedBagOfWords) -> DataFrame:
    """Index rows for notes with text: embedding plus metadata rendered as text."""
    return rendered_notes(notes).withColumn(
        "embedding", embedding_column("note_text", encoder_factory)).select(*INDEX_COLUMNS)


def vector_norm(vec: Column) -> Column:
    sq = F.aggregate(vec, F.lit(0.0).cast("double"),
                     lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.sqrt(sq)


def sparse_dot(vec: Column, query: list[float]) -> Column:
    """Dot product with a constant query, over the query's non-zero positions."""
    terms = [F.element_at(vec, i + 1).cast("double") * F.lit(float(q))
             for i, q in enumerate(query) if q != 0.0]
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def cosine_distance(vec: Column, query: list[float]) -> Column:
    """1 - cosine similarity in double; NULL when either vector is all zeros."""
    qnorm = math.sqrt(sum(float(q) * float(q) for q in query))
    if qnorm == 0.0:
        return F.lit(None).cast("double")
    sim = F.try_divide(sparse_dot(vec, query), vector_norm(vec) * F.lit(qnorm))
    return F.lit(1.0) - sim


def with_distance(index: DataFrame, query: list[float], vec: str = "embedding") -> DataFrame:
    """Index rows that can be ranked, with their ``distance`` to the query."""
    return (index.withColumn("distance", cosine_distance(F.col(vec), query))
            .where(F.col("distance").isNotNull()))


def nearest(index: DataFrame, query: list[float], k: int) -> DataFrame:
    """The k nearest rows overall, ranked 1..k by distance then note_id."""
    ranked = with_distance(index, query).orderBy("distance", "note_id").limit(k)
    order = Window.orderBy("distance", "note_id")
    return ranked.withColumn("rank", F.row_number().over(order))


def nearest_per_patient(index: DataFrame, query: list[float], k: int,
                        partition: str = "patient_id") -> DataFrame:
    """Each patient's k nearest rows, ranked 1..k by distance then note_id."""
    order = Window.partitionBy(partition).orderBy("distance", "note_id")
    return (with_distance(index, query)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


SEARCH_BLOCK = 256
HIT_SCHEMA = "query_no int, note_id string, distance double"


def search(index: DataFrame, queries: list[list[float]], k: int, digits: int = 6) -> DataFrame:
    """(query_no, rank, note_id, distance): the k nearest notes of each query, in one scan.

    Queries are numbered from 1.  Distances are rounded to ``digits`` decimals, and equal ones
    are ranked by note_id.  Every task multiplies its vectors with a block of queries at a time
    and keeps the best k of each, so tasks times k rows per query are shuffled.  All-zero
    vectors and queries have no hits.
    """
    wanted = np.array(queries, dtype=np.float64, ndmin=2)
    lengths = np.linalg.norm(wanted, axis=1)
    numbers = np.flatnonzero(lengths)
    wanted = wanted[numbers] / lengths[numbers, None]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, dtype=object))] * len(numbers)
        for batch in batches:
            vectors = batch.column("embedding")
            if not len(numbers) or not len(vectors):
                continue
            values = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
            norms = np.linalg.norm(values, axis=1)
            real = np.flatnonzero(norms)
            values, ids = values[real] / norms[real, None], batch.column("note_id").take(pa.array(real))
            for start in range(0, len(numbers), SEARCH_BLOCK):
                away = np.round(1.0 - wanted[start:start + SEARCH_BLOCK] @ values.T, digits)
                for i, row in enumerate(away, start):
                    near = np.arange(len(row))
                    if len(row) > k:
                        near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1])
                    distance = np.concatenate([best[i][0], row[near]])
                    note = np.concatenate([best[i][1], ids.take(pa.array(near)).to_numpy(zero_copy_only=False)])
                    keep = np.lexsort((note, distance))[:k]
                    best[i] = distance[keep], note[keep]
        for number, (distance, note) in zip(numbers, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number + 1] * len(note), pa.int32()), pa.array(note, pa.string()), pa.array(distance)],
                ["query_no", "note_id", "distance"])

    order = Window.partitionBy("query_no").orderBy("distance", "note_id")
    found = index.select("note_id", "embedding").where(F.size("embedding") > 0).mapInArrow(scan, HIT_SCHEMA)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_no", "rank", "note_id", "distance")


# --------------------------------------------------------------------------- approximate

def quantized(vec: Column, scale: int = 127) -> Column:
    """Scalar-quantised copy of a unit vector: one signed byte per position."""
    return F.transform(vec, lambda x: F.round(x * F.lit(float(scale))).cast("byte"))


def approx_index(index: DataFrame) -> DataFrame:
    """The compact search table: id, patient and an 8-bit code per position.

    Its vectors take a quarter of the float index's bytes, so the candidate
    scan reads far less data; full vectors are only fetched for candidates.
    """
    return index.select("note_id", "patient_id", quantized(F.col("embedding")).alias("code"))


def approx_nearest_per_patient(index: DataFrame, query: list[float], k: int,
                               candidates: int | None = None) -> DataFrame:
    """Per patient, the k nearest notes found through the quantised index.

    The quantised scan keeps ``candidates`` rows per patient, by default twice ``k`` and
    ten more than ``k`` at least; those are
    re-ranked with exact distances from the full vectors, so every returned
    distance is exact.  A true neighbour is missed only when quantisation error
    pushes it below the candidate cut, which the margin makes rare.
    """
    candidates = max(2 * k, k + 10) if candidates is None else candidates
    codes = approx_index(index)
    shortlist = nearest_per_patient(
        codes.withColumnRenamed("code", "embedding"), query, candidates) \
        .select("note_id", "patient_id")
    full = index.select("note_id", "patient_id", "embedding")
    exact = shortlist.join(full, ["note_id", "patient_id"])
    return nearest_per_patient(exact, query, k)
