"""Note embedding, retrieval, context, prompts and summaries."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from carebeacon.functions.encoder import HashedBagOfWords
from carebeacon.functions.text import first_sentence
from carebeacon.plans import notes, notes_sql
from conftest import assert_same_rows, rows_of_duck

CASES = [
    (notes.embed_notes, notes_sql.EMBED_NOTES_SQL),
    (notes.retrieve_notes, notes_sql.RETRIEVE_NOTES_SQL),
    (notes.topk_notes_per_patient, notes_sql.TOPK_NOTES_PER_PATIENT_SQL),
    (notes.summary_context, notes_sql.SUMMARY_CONTEXT_SQL),
    (notes.summary_prompts, notes_sql.SUMMARY_PROMPTS_SQL),
    (notes.summary_fallback, notes_sql.SUMMARY_FALLBACK_SQL),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, oracle):
    assert_same_rows(job(spark, sf001), duck_sf001, oracle)


@pytest.mark.parametrize("job,oracle", CASES[1:4], ids=[c[0].__name__ for c in CASES[1:4]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, oracle):
    assert_same_rows(job(spark, odd_dir), duck_odd, oracle)


def test_encoder_laws():
    enc = HashedBagOfWords()
    v = enc.encode(pd.Series(["Rent is OVERDUE.", "rent   is\r\noverdue", "", "  — !", None,
                              "Rent is overdue."]))
    assert (v[0] == v[1]).all() and (v[0] == v[5]).all()
    assert not v[2].any() and not v[3].any() and not v[4].any()
    assert abs(float((v[0].astype("float64") ** 2).sum()) - 1.0) < 1e-6


def test_first_sentence_rules():
    assert first_sentence("  Staying in a shelter. Rent is due.") == "Staying in a shelter."
    assert first_sentence("Dr. Smith saw her") == "Dr."
    assert first_sentence("v1.2 release") == "v1.2 release"
    assert first_sentence("Help!\nNow.") == "Help!"
    assert first_sentence("   ") == ""


def test_topk_plan_uses_group_limit(spark, sf001):
    plan = notes.topk_notes_per_patient(spark, sf001)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
    df = notes.topk_notes_per_patient(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_approx_topk_meets_recall_bounds(spark, odd_dir, duck_odd):
    exact = rows_of_duck(duck_odd, notes_sql.TOPK_NOTES_PER_PATIENT_SQL, digits=15)
    by_patient: dict[str, list] = {}
    for pid, rank, nid, dist in exact:
        by_patient.setdefault(pid, []).append((rank, nid, dist))
    got: dict[str, list] = {}
    for r in notes.approx_topk_notes(spark, odd_dir).collect():
        got.setdefault(r.patient_id, []).append((r.rank, r.note_id, r.distance))
    assert set(got) == set(by_patient)
    share, first_hits = [], 0
    for pid, rows in by_patient.items():
        cut = max(d for _, _, d in rows)
        mine = got[pid]
        assert len(mine) == len(rows)
        share.append(sum(d <= cut + 1e-9 for _, _, d in mine) / len(mine))
        first_hits += min(rows)[1] in {n for _, n, _ in mine}
    assert sum(share) / len(share) >= 0.95
    assert first_hits >= 0.99 * len(by_patient)


def test_patient_retrieval_filters_before_cut(spark, sf001):
    counts = notes._notes(spark, sf001).groupBy("patient_id").count() \
        .orderBy("count", ascending=False).first()
    pid = counts.patient_id
    rows = notes.retrieve_patient_notes(spark, sf001, pid).collect()
    assert 0 < len(rows) <= 5 and all(r.patient_id == pid for r in rows)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert notes.retrieve_patient_notes(spark, sf001, "").count() == 0
    assert notes.retrieve_patient_notes(spark, sf001, "P999999999999").count() == 0


def test_summaries_are_first_sentences_of_cited_notes(spark, sf001):
    texts = {r.note_id: r.note_text for r in notes._notes(spark, sf001).collect()}
    for r in notes.patient_summaries(spark, sf001).collect():
        want = []
        for nid in r.source_note_ids:
            t = texts[nid].strip()
            cut = next((i + 1 for i, ch in enumerate(t) if ch in ".!?"
                        and (i + 1 == len(t) or t[i + 1].isspace())), len(t))
            if t[:cut]:
                want.append(t[:cut])
        assert r.summary == "\n".join(want)


def test_index_is_incremental_and_restartable(spark, sf0001, tmp_path):
    path = str(tmp_path / "index")
    first = notes.index_notes(spark, sf0001, path)
    n = first.count()
    assert n == first.select("note_id").distinct().count()
    os.makedirs(f"{path}/part=99999999999999999999-stopped")
    first.limit(3).toPandas().to_parquet(f"{path}/part=99999999999999999999-stopped/x.parquet")
    again = notes.index_notes(spark, sf0001, path)
    assert again.count() == n
    assert sorted(map(tuple, first.select("note_id", "note_text").collect())) == \
        sorted(map(tuple, again.select("note_id", "note_text").collect()))


def test_summary_appends_never_rewrite(spark, sf0001, tmp_path):
    import datetime as dt

    from carebeacon.sources import sinks

    table = str(tmp_path / "summaries")
    rows = notes.batch_summaries(spark, sf0001).persist()
    first = sinks.append_summaries(rows, table, "v1.0", dt.datetime(2026, 1, 10))
    sinks.append_summaries(rows, table, "v1.0", dt.datetime(2026, 1, 11))
    with pytest.raises(Exception):
        sinks.append_summaries(rows, table, "v1.0", dt.datetime(2026, 1, 10))
    all_rows = sinks.read_summaries(spark, table)
    assert all_rows.count() == 2 * first.count()
    assert all_rows.select("summary_id").distinct().count() == all_rows.count()


def test_note_dates_render_the_same_in_any_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from carebeacon.functions.text import render_timestamp

    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0, 120),),
                                (dt.datetime(2025, 11, 2, 1, 30),), (None,)], "ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(render_timestamp(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-03-09 02:30:00.000120", "2025-11-02 01:30:00", None]
