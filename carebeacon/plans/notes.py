"""Note indexing, retrieval and summarisation jobs.

Notes are embedded with a pluggable encoder (``encoder_factory``) and ranked by
cosine distance to a fixed housing and social-needs query.  Each patient's ten
nearest notes feed a cited summary produced by a pluggable completion model
(``completion_factory``).

``index_notes`` keeps a persistent index: every run appends only notes whose
id is not yet indexed, as a separately committed batch folder, so a stopped run
can simply be started again.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeacon.functions.dates import as_timestamp
from carebeacon.functions.encoder import HashedBagOfWords, encode_query, embedding_column
from carebeacon.functions.text import HOUSING_QUERY, passages
from carebeacon.operators import retrieval as r
from carebeacon.operators import summaries as s
from carebeacon.operators.features import patient_ids
from carebeacon.operators.lookups import MAX_BROADCAST_ROWS, counted_broadcast
from carebeacon.plans.features import cohort_ids, select_cohort
from carebeacon.session import fresh_dir, shared_dir
from carebeacon.sources import sinks
from carebeacon.sources.tables import ClinicalTables
from carebeacon.sources.versioned import committed_parts, write_new_part

METADATA = ("patient_id", "encounter_id", "note_date", "note_type", "author_role")
INDEX_SCHEMA = T.StructType([
    T.StructField("note_id", T.StringType()), T.StructField("note_text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    *[T.StructField(c, T.StringType()) for c in METADATA],
])


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClinicalTables(spark, data_dir).clinical_notes


def note_index(spark: SparkSession, data_dir: str, encoder_factory=HashedBagOfWords,
               index_path: str | None = None, patient_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Index rows of every note with text, or of the given patients' notes only.

    They are read from the index saved at ``index_path`` if there is one, so no text is
    encoded again; otherwise they are computed from the note table.
    """
    if index_path is not None:
        return select_cohort(read_index(spark, index_path), patient_ids)
    notes = select_cohort(_notes(spark, data_dir), patient_ids)
    return r.index_rows(r.unique_notes(notes), encoder_factory)


def embed_notes(spark: SparkSession, data_dir: str, encoder_factory=HashedBagOfWords) -> DataFrame:
    """(note_id, embedding) for every distinct note with text, whole text encoded."""
    notes = r.unique_notes(_notes(spark, data_dir).select(
        "note_id", "patient_id", "note_text", "created_at"))
    return notes.select("note_id", embedding_column("note_text", encoder_factory)
                        .alias("embedding"))


# --------------------------------------------------------------------------- index

def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The committed rows of the note index, or an empty index."""
    parts = committed_parts(spark, index_path)
    if not parts:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(*parts)


def index_notes(spark: SparkSession, data_dir: str, index_path: str | None = None,
                encoder_factory=HashedBagOfWords) -> DataFrame:
    """Append notes not yet indexed to the index at ``index_path`` and return the index.

    Ids are compared first, so the texts of indexed notes are neither shuffled nor encoded.
    """
    path = index_path or fresh_dir(spark, "note_index")
    notes = _notes(spark, data_dir)
    if committed_parts(spark, path):
        known = read_index(spark, path).select("note_id")
        new = notes.select("note_id").distinct().join(known, "note_id", "left_anti")
        notes = notes.join(counted_broadcast(new), "note_id", "left_semi")
    write_new_part(r.index_rows(r.unique_notes(notes), encoder_factory), path)
    return read_index(spark, path)


# --------------------------------------------------------------------------- retrieval

def _query(encoder_factory, text: str = HOUSING_QUERY) -> list[float]:
    return encode_query(text, encoder_factory)


def _embedded(notes: DataFrame, encoder_factory, *extra: str) -> DataFrame:
    """Distinct notes with text and their embedding, keeping only the needed columns."""
    kept = notes.select("note_id", "patient_id", "note_text", "created_at", *extra)
    return r.unique_notes(kept).withColumn(
        "embedding", embedding_column("note_text", encoder_factory))


def search_notes(spark: SparkSession, index_path: str, queries: list[str], k: int = 5,
                 patient_id: str | None = None, encoder_factory=HashedBagOfWords) -> DataFrame:
    """Answer free-text ``queries`` from the index saved at ``index_path``.

    Each query gets its k nearest notes, of one patient if ``patient_id`` is given, with their
    text and metadata as indexed.  Only the queries are encoded.  All of them share one scan of
    the saved vectors; texts are read for the hits alone.  Queries are numbered from 1; one
    without a word has no hits.
    """
    index = read_index(spark, index_path)
    if patient_id is not None:
        index = index.where(F.col("patient_id") == F.lit(patient_id))
    vectors = encoder_factory().encode(pd.Series(queries, dtype=object)).tolist() if queries else []
    hits = r.search(index, vectors, k)
    if k * len(queries) <= MAX_BROADCAST_ROWS:
        hits = F.broadcast(hits)
    return index.join(hits, "note_id").select(
        "query_no", "rank", "note_id", "distance", "note_text", *METADATA)


def retrieve_notes(spark: SparkSession, data_dir: str, k: int = 5, query: str = HOUSING_QUERY,
                   encoder_factory=HashedBagOfWords) -> DataFrame:
    """The k notes nearest the query across all patients, nearest first."""
    hits = r.nearest(_embedded(_notes(spark, data_dir), encoder_factory, "note_type"),
                     _query(encoder_factory, query), k)
    return hits.select("rank", "note_id", "patient_id", "note_type", "distance")


def retrieve_patient_notes(spark: SparkSession, data_dir: str, patient_id: str, k: int = 5,
                           query: str = HOUSING_QUERY,
                           encoder_factory=HashedBagOfWords) -> DataFrame:
    """One patient's k nearest notes; the patient filter applies before the cut."""
    notes = _notes(spark, data_dir).where(F.col("patient_id") == F.lit(patient_id))
    hits = r.nearest(_embedded(notes, encoder_factory), _query(encoder_factory, query), k)
    return hits.select("rank", "note_id", "patient_id", "distance")


def ranked_notes(spark: SparkSession, data_dir: str, k: int = 10, query: str = HOUSING_QUERY,
                 encoder_factory=HashedBagOfWords, index: DataFrame | None = None,
                 index_path: str | None = None) -> DataFrame:
    """Index rows of each patient's k nearest notes, with ``rank`` and ``distance``."""
    rows = index if index is not None else note_index(spark, data_dir, encoder_factory, index_path)
    return r.nearest_per_patient(rows, _query(encoder_factory, query), k)


def topk_notes_per_patient(spark: SparkSession, data_dir: str, k: int = 10,
                           encoder_factory=HashedBagOfWords, index_path: str | None = None) -> DataFrame:
    """Every patient's k nearest notes to the housing query, from a saved index if given."""
    rows = (_embedded(_notes(spark, data_dir), encoder_factory) if index_path is None
            else read_index(spark, index_path))
    hits = r.nearest_per_patient(rows.select("note_id", "patient_id", "embedding"),
                                 _query(encoder_factory), k)
    return hits.select("patient_id", "rank", "note_id", "distance")


def approx_topk_notes(spark: SparkSession, data_dir: str, k: int = 10, candidates: int | None = None,
                      encoder_factory=HashedBagOfWords) -> DataFrame:
    """Every patient's k nearest notes through the 8-bit quantised index.

    The notes are embedded once into an index checkpointed in the shared
    checkpoint folder; the candidate scan reads its quantised codes and only
    the candidates' full vectors are fetched.
    """
    shared_dir(spark)
    index = _embedded(_notes(spark, data_dir), encoder_factory) \
        .select("note_id", "patient_id", "embedding").checkpoint()
    hits = r.approx_nearest_per_patient(index, _query(encoder_factory), k, candidates)
    return hits.select("patient_id", "rank", "note_id", "distance")


SUMMARY_TOPICS = (
    "Housing status and homelessness risk factors", "Social determinants of health",
    "Psychiatric and substance use history", "Recent emergency department visits",
    "Discharge planning and follow-up needs")


def topic_evidence(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = SUMMARY_TOPICS,
                   encoder_factory=HashedBagOfWords, patient_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Each patient's note passage nearest to each topic, word for word, to check summaries against.

    Passages are sentences and lines.  Topics are numbered from 1; one that shares nothing with any
    passage of a patient (distance 1) has no row.  Ties go to the first note, then passage.
    """
    notes = select_cohort(_notes(spark, data_dir), patient_ids)
    found = notes.select("patient_id", "note_id", F.explode(passages("note_text")).alias("passage")).withColumn(
        "embedding", embedding_column("passage", encoder_factory))
    vectors = encoder_factory().encode(pd.Series(topics, dtype=object)).tolist()
    # One distance per topic and passage, then the least per patient: only winners are shuffled.
    distances = found.select("patient_id", "note_id", "passage", *[
        F.round(r.cosine_distance(F.col("embedding"), v), 6).alias(f"d{i}") for i, v in enumerate(vectors, 1)])
    nearest = [F.struct(F.lit(i).alias("topic_no"), F.min(F.when(F.col(f"d{i}") < 1, F.struct(
        F.col(f"d{i}").alias("distance"), "note_id", "passage"))).alias("best")) for i in range(1, len(topics) + 1)]
    return distances.groupBy("patient_id").agg(F.array(*nearest).alias("topics")).select(
        "patient_id", F.inline("topics")).where(F.col("best").isNotNull()).select(
        "patient_id", "topic_no", "best.note_id", "best.passage", "best.distance")


# --------------------------------------------------------------------------- summaries

def summary_context(spark: SparkSession, data_dir: str, k: int = 10, encoder_factory=HashedBagOfWords,
                    index_path: str | None = None) -> DataFrame:
    """Per patient with ranked notes: the note context block and the cited ids."""
    ctx = s.context(ranked_notes(spark, data_dir, k, encoder_factory=encoder_factory, index_path=index_path))
    return ctx.select("patient_id", "context", "source_note_ids", "n_notes")


def summary_prompts(spark: SparkSession, data_dir: str, k: int = 10,
                    head: str = s.PROMPT_HEAD, tail: str = s.PROMPT_TAIL,
                    encoder_factory=HashedBagOfWords, index_path: str | None = None) -> DataFrame:
    """Per patient with ranked notes: the full request for the completion model."""
    ctx = s.context(ranked_notes(spark, data_dir, k, encoder_factory=encoder_factory, index_path=index_path))
    return s.prompts(ctx, head, tail).select("patient_id", "prompt", "prompt_chars")


def _summaries(ranked: DataFrame, completion_factory, calls: s.Calls = s.Calls()) -> DataFrame:
    return s.complete(s.prompts(s.context(ranked)), completion_factory, calls)


def patient_summaries(spark: SparkSession, data_dir: str, k: int = 10,
                      encoder_factory=HashedBagOfWords, completion_factory=s.ExtractiveSummary,
                      calls: s.Calls = s.Calls(), index_path: str | None = None) -> DataFrame:
    """Per patient with ranked notes: the completion model's summary and cited ids."""
    ranked = ranked_notes(spark, data_dir, k, encoder_factory=encoder_factory, index_path=index_path)
    return _summaries(ranked, completion_factory, calls).select("patient_id", "summary", "source_note_ids")


def summary_fallback(spark: SparkSession, data_dir: str, encoder_factory=HashedBagOfWords,
                     index_path: str | None = None) -> DataFrame:
    """Known patients without any rankable note get the fixed no-notes summary."""
    rows = (_embedded(_notes(spark, data_dir), encoder_factory) if index_path is None
            else read_index(spark, index_path))
    rankable = r.with_distance(rows, _query(encoder_factory)).select("patient_id").distinct()
    without = patient_ids(ClinicalTables(spark, data_dir).patients).join(
        rankable, "patient_id", "left_anti")
    return s.fallback(without).select("patient_id", "summary", "source_note_ids")


def batch_summaries(spark: SparkSession, data_dir: str, patient_ids: list[str] | DataFrame | None = None,
                    k: int = 10, encoder_factory=HashedBagOfWords,
                    completion_factory=s.ExtractiveSummary, calls: s.Calls = s.Calls(),
                    index_path: str | None = None) -> DataFrame:
    """Summaries for the requested ids (``None``: every patient with notes), one plan.

    Ids without ranked notes, unknown ids and the empty string get the fallback.
    ``patient_ids`` is a list or a DataFrame with that column.  Notes are restricted to
    the cohort before they are embedded, ranked and summarised.
    """
    if patient_ids is None:
        requested = _notes(spark, data_dir).select("patient_id").distinct()
    else:
        requested = cohort_ids(spark, patient_ids)
    rows = note_index(spark, data_dir, encoder_factory, index_path, patient_ids)
    ranked = ranked_notes(spark, data_dir, k, encoder_factory=encoder_factory, index=rows)
    return s.with_fallback(requested, _summaries(ranked, completion_factory, calls))


def stale_summaries(ranked: DataFrame, stored: DataFrame) -> DataFrame:
    """(patient_id, reason) for patients whose stored summaries don't cite their ranked notes.

    ``missing``: the patient has no stored summary; ``changed``: none of the latest ones cites
    exactly the ranked notes, whatever their order.  Rows without a time are the earliest.
    """
    wanted = ranked.groupBy("patient_id").agg(F.sort_array(F.collect_set("note_id")).alias("wanted"))
    cited = F.coalesce(F.array_compact("source_note_ids"), F.array().cast("array<string>"))
    age = F.struct(F.col("generated_at").isNotNull().alias("dated"), "generated_at")
    latest = stored.select("patient_id", age.alias("age"), F.sort_array(F.array_distinct(cited)).alias("cited")) \
        .groupBy("patient_id", "age").agg(F.collect_set("cited").alias("cited")) \
        .groupBy("patient_id").agg(F.max(F.struct("age", "cited"))["cited"].alias("latest"))
    reason = F.when(F.col("latest").isNull(), "missing").when(
        ~F.array_contains("latest", F.col("wanted")), "changed")
    return wanted.join(latest, "patient_id", "left").select("patient_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def refresh_summaries(spark: SparkSession, data_dir: str, summary_path: str, index_path: str | None = None,
                      model_version: str = "v1.0", run_ts=None, k: int = 10,
                      encoder_factory=HashedBagOfWords, completion_factory=s.ExtractiveSummary,
                      calls: s.Calls = s.Calls(batch=16, at_once=8)) -> DataFrame:
    """Summarise patients again whose summary is missing or no longer cites their nearest notes.

    The summary table at ``summary_path`` gets the new summaries; run again, the job finds
    nothing to do.  Notes are ranked without their texts, which are read for stale patients
    only, and the model is called for no one else.  Returns one row per stale patient with the
    reason; if the model kept failing, ``error`` says why and nothing is stored, so the next run
    tries again.
    """
    ts = as_timestamp(run_ts) if run_ts is not None else dt.datetime.now().replace(microsecond=0)
    shared_dir(spark)
    ranked = topk_notes_per_patient(spark, data_dir, k, encoder_factory, index_path).checkpoint()
    stale = stale_summaries(ranked, sinks.read_summaries(spark, summary_path)).checkpoint()
    cited = ranked.join(counted_broadcast(stale), "patient_id").select("note_id", "rank", "reason")
    if index_path is not None:
        texts = read_index(spark, index_path).drop("embedding")
    else:
        notes = _notes(spark, data_dir).join(counted_broadcast(cited), "note_id", "left_semi")
        texts = r.rendered_notes(r.unique_notes(notes))
    done = _summaries(texts.join(cited, "note_id"), completion_factory, calls)
    done = done.join(stale, "patient_id").checkpoint()
    sinks.append_summaries(done, summary_path, model_version, ts)
    return done.select("patient_id", "reason", "summary", "source_note_ids", "error")


def index_and_summarise_notes(spark: SparkSession, data_dir: str,
                              index_path: str | None = None, summary_path: str | None = None,
                              model_version: str = "v1.0", run_ts=None,
                              encoder_factory=HashedBagOfWords, completion_factory=s.ExtractiveSummary,
                              calls: s.Calls = s.Calls()) -> DataFrame:
    """Index all notes, summarise every patient with notes and append the summaries.

    Returns the rows appended by this run, read back from the summary table.
    """
    ts = as_timestamp(run_ts) if run_ts is not None else dt.datetime.now().replace(microsecond=0)
    index_path = index_path or fresh_dir(spark, "note_index")
    index_notes(spark, data_dir, index_path, encoder_factory)
    summaries = batch_summaries(spark, data_dir, None, encoder_factory=encoder_factory,
                                completion_factory=completion_factory, calls=calls, index_path=index_path)
    path = summary_path or fresh_dir(spark, "rag_summaries")
    return sinks.append_summaries(summaries, path, model_version, ts)
