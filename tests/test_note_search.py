"""Searching the saved note index and refreshing summaries. The notes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from carebeacon.functions.encoder import HashedBagOfWords
from carebeacon.operators import retrieval
from carebeacon.plans import notes
from carebeacon.sources import sinks
from carebeacon.sources.schemas import SCHEMAS
from carebeacon.streaming.notes import stream_note_index

QUERIES = ["sleeping in a car", "!?", "Cannot afford  MEDICATIONS", "alcohol"]
RUN = dt.datetime(2026, 1, 10)


class DriverOnly(HashedBagOfWords):
    """An encoder that refuses to work inside tasks, where notes would be encoded."""

    def encode(self, texts):
        assert TaskContext.get() is None
        return super().encode(texts)


@pytest.fixture(scope="module")
def index(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("search") / "index")
    notes.index_notes(spark, sf001, path)
    return path


def nearest(rows, query: str, k: int) -> list[tuple]:
    """(rank, note_id, distance) by comparing one query with every indexed note."""
    wanted = HashedBagOfWords().encode(pd.Series([query]))[0].astype(float)
    found = []
    for row in rows:
        vector = np.array(row.embedding, dtype=float)
        if vector.any() and wanted.any():
            cosine = vector @ wanted / np.linalg.norm(vector) / np.linalg.norm(wanted)
            found.append((round(1 - cosine, 6), row.note_id))
    return [(i, note, distance) for i, (distance, note) in enumerate(sorted(found)[:k], 1)]


def test_searches_equal_a_comparison_with_every_note(spark, index):
    rows = notes.read_index(spark, index).collect()
    stored = {r.note_id: r for r in rows}
    got = notes.search_notes(spark, index, QUERIES, k=30, encoder_factory=DriverOnly).collect()
    for number, query in enumerate(QUERIES, 1):
        hits = sorted((r.rank, r.note_id, r.distance) for r in got if r.query_no == number)
        assert hits == nearest(rows, query, 30)
    for r in got:
        assert all(r[c] == stored[r.note_id][c] for c in ("note_text", *notes.METADATA))


def test_search_laws(spark, index):
    def hits(queries, k=8, **options):
        rows = notes.search_notes(spark, index, queries, k, **options).collect()
        return sorted((r.query_no, r.rank, r.note_id) for r in rows)

    alone = hits(["daily alcohol use"])
    assert hits(["Daily   ALCOHOL use", "rent"])[:8] == alone == hits(["daily alcohol use"], 20)[:8]
    patient = notes.read_index(spark, index).where("patient_id != ''").first().patient_id
    owned = {r.note_id for r in notes.read_index(spark, index).where(f"patient_id = '{patient}'").collect()}
    found = hits(["daily alcohol use"], 99, patient_id=patient)
    assert {h[2] for h in found} == owned and hits([]) == hits(["..."]) == []


def test_blocks_of_queries_and_ties(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "SEARCH_BLOCK", 2)
    vectors = [(f"n{i:02}", [1.0, float(i // 10)]) for i in range(40)] + [("zero", [0.0, 0.0]), ("none", [])]
    table = spark.createDataFrame(vectors, "note_id string, embedding array<float>").repartition(3)
    got = retrieval.search(table, [[1.0, 0.0], [0.0, 0.0], [0.0, 2.0], [1.0, 1.0]], 12).collect()
    ranked = {q: [r.note_id for r in sorted(got, key=lambda r: r.rank) if r.query_no == q] for q in (1, 2, 3, 4)}
    ids = [v[0] for v in vectors]
    assert ranked == {1: ids[:12], 2: [], 3: [*ids[30:40], *ids[20:22]], 4: [*ids[10:20], *ids[20:22]]}


def test_jobs_read_the_saved_index_as_they_read_the_notes(spark, sf001, index):
    for job in (notes.topk_notes_per_patient, notes.summary_context, notes.patient_summaries, notes.summary_fallback):
        fresh, saved = (sorted(map(str, job(spark, sf001, **o).collect())) for o in (
            {}, {"index_path": index, "encoder_factory": DriverOnly}))
        assert fresh == saved


def clinic(spark, folder: Path, patients: int) -> str:
    rows = [(f"n{p}-{i}", f"p{p}", None, None, "ED Note", None, f"Rent {i} is due.", RUN)
            for p in range(patients) for i in range(3)]
    rows.append(("bad", "broken", None, None, None, None, "BROKEN rent.", RUN))
    spark.createDataFrame(rows, SCHEMAS["clinical_notes"]).write.parquet(f"{folder}/clinical_notes.parquet")
    return str(folder)


def test_stopped_append_is_repeated_and_never_read(spark, tmp_path):
    table = str(tmp_path / "summaries")
    rows = spark.createDataFrame([("p", "Rent.", ["n"])], "patient_id string, summary string, source_note_ids array<string>")
    rows.write.parquet(f"{table}/run=20260110T000000000000-v1~stopped")
    Path(table, "run=20260110T000000000000-v1~stopped", "_SUCCESS").unlink()
    assert sinks.read_summaries(spark, table).count() == 0
    sinks.append_summaries(rows, table, "v1", RUN)
    assert sinks.read_summaries(spark, table).count() == 1
    with pytest.raises(FileExistsError):
        sinks.append_summaries(rows, table, "v1", RUN)


def test_stream_takes_the_first_version_in_any_file_of_a_load(spark, tmp_path):
    versions = [("n", "p", None, None, None, None, text, RUN + dt.timedelta(day)) for text, day in
                (("Second.", 2), ("First.", 1), ("Third.", 3))]
    for i, row in enumerate(versions):
        spark.createDataFrame([row], SCHEMAS["clinical_notes"]).write.parquet(f"{tmp_path}/land/load=1/part{i}")
    got = stream_note_index(spark, f"{tmp_path}/land", f"{tmp_path}/work").collect()
    assert [r.note_text for r in got] == ["First."]
