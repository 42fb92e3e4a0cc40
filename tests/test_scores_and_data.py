"""Stored-score jobs, reports and data-management jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carebeacon.functions import bands
from carebeacon.operators import metrics
from carebeacon.plans import features, ingest, ingest_sql, reports
from carebeacon.plans import scores, scores_sql
from conftest import assert_same_rows, rows_of_duck

CASES = [
    (scores.risk_category_cut, scores_sql.RISK_CATEGORY_CUT_SQL),
    (scores.risk_category_sql, scores_sql.RISK_CATEGORY_SQL_SQL),
    (scores.risk_category_scorer, scores_sql.RISK_CATEGORY_SCORER_SQL),
    (scores.roc_auc, scores_sql.ROC_AUC_SQL),
    (scores.precision_recall, scores_sql.PRECISION_RECALL_SQL),
    (scores.score_calibration, scores_sql.SCORE_CALIBRATION_SQL),
    (ingest.constraint_violations, ingest_sql.CONSTRAINT_VIOLATIONS_SQL),
    (ingest.patients_with_notes, ingest_sql.PATIENTS_WITH_NOTES_SQL),
    (ingest.load_notes, ingest_sql.LOAD_NOTES_SQL),
]


def with_outcomes(spark, folder, con):
    """Register the stored scores with their labels as the view scored_outcomes."""
    label = features.forward_label(spark, folder)
    stored = spark.read.parquet(f"{folder}/patient_risk_scores.parquet")
    outcomes = stored.join(label, "patient_id").where("risk_score IS NOT NULL AND NOT isnan(risk_score)")
    con.register("scored_outcomes", outcomes.selectExpr(
        "patient_id", "risk_score AS score", "label_homeless_risk_90d AS label").toArrow())


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, oracle):
    with_outcomes(spark, sf001, duck_sf001)
    assert_same_rows(job(spark, sf001), duck_sf001, oracle)


@pytest.mark.parametrize("job,oracle", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, oracle):
    with_outcomes(spark, odd_dir, duck_odd)
    assert_same_rows(job(spark, odd_dir), duck_odd, oracle)


def test_band_edges(spark):
    vals = [0.0, 0.3, 0.5, 0.7, 1.0, 1.1, None, float("nan"), -0.1]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    got = df.select(bands.band_warehouse(F.col("s")).alias("w"),
                    bands.band_right_closed(F.col("s")).alias("c"),
                    bands.band_scorer(F.col("s")).alias("m")).collect()
    L, M, H = bands.LOW, bands.MED, bands.HIGH
    assert [r.w for r in got] == [L, M, M, H, H, H, H, H, L]
    assert [r.c for r in got] == [None, L, M, M, H, None, None, None, None]
    assert [r.m for r in got] == [L, L, M, M, H, None, None, None, None]


def test_warehouse_band_sql_function(spark):
    bands.register_warehouse_band_function(spark)
    got = [r[0] for r in spark.sql(
        "SELECT fn_categorize_risk_score(s) FROM VALUES (0.0), (0.3), (0.7), (NULL) AS t(s)"
    ).collect()]
    assert got == ["LOW_RISK", "MED_RISK", "HIGH_RISK", "HIGH_RISK"]


def test_metric_arithmetic(spark):
    rows = [(0.9, 1), (0.7, 1), (0.3, 1), (0.7, 0), (0.3, 0), (0.0, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    assert metrics.exact_auc(df) == pytest.approx(7 / 9)
    pr = metrics.confusion_at(df, 0.5).first()
    assert (pr.tp, pr.fp, pr.fn, pr.tn) == (2, 1, 1, 2)
    assert pr.precision == pytest.approx(2 / 3) and pr.recall == pytest.approx(2 / 3)
    one_class = spark.createDataFrame([(0.5, 1)], "score double, label int")
    assert metrics.auc_table(one_class).first().auc is None


def test_score_quantiles_rank_error(spark, sf001):
    q = scores.approx_score_quantiles(spark, sf001).collect()
    vals = sorted(r.risk_score for r in spark.read.parquet(f"{sf001}/patient_risk_scores.parquet")
                  .collect() if r.risk_score is not None and r.risk_score == r.risk_score)
    n = len(vals)
    assert [r.p for r in q] == list(metrics.QUANTILE_PROBS)
    for r in q:
        below = sum(v < r.value for v in vals)
        at_or_below = sum(v <= r.value for v in vals)
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n
        assert r.value in vals


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([(None,), (float("nan"),)], "risk_score double")
    assert all(r.value is None for r in metrics.score_quantiles(empty, "risk_score").collect())


def test_approx_distinct_diagnoses_within_bounds(spark, sf001, duck_sf001):
    got = {r.patient_id: r.approx_unique_diagnoses
           for r in reports.approx_distinct_diagnoses(spark, sf001).collect()}
    exact = dict(map(tuple, features.diagnosis_count(spark, sf001).collect()))
    assert set(got) == set(exact)
    close = 0
    for pid, e in exact.items():
        a = got[pid]
        if e == 0:
            assert a == 0
        assert abs(a - e) <= max(2, 0.2 * e)
        close += abs(a - e) <= max(1, 0.05 * e)
    assert close >= 0.99 * len(exact)


def _stored_rows(con, table):
    return {tuple(r) for r in con.execute(f"SELECT * FROM {table}").fetchall()}


def test_current_encounters_pick_latest_stored_version(spark, odd_dir, duck_odd):
    cur = ingest.current_encounters(spark, odd_dir)
    rows = cur.collect()
    ids = {r[0] for r in duck_odd.execute("SELECT DISTINCT encounter_id FROM encounters").fetchall()}
    assert len(rows) == len(ids) and {r.encounter_id for r in rows} == ids
    stored = _stored_rows(duck_odd, "encounters")
    best = dict(duck_odd.execute("""
        SELECT encounter_id, max(struct_pack(c := created_at IS NOT NULL, t := created_at))
        FROM encounters GROUP BY 1""").fetchall())
    for r in rows:
        assert tuple(r) in stored
        b = best[r.encounter_id]
        assert r.created_at == b["t"]


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    path = str(tmp_path / "current_encounters")
    first = ingest.current_encounters(spark, odd_dir, table=path)
    again = ingest.current_encounters(spark, odd_dir, table=path)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()),
                                                                  key=repr)


def test_current_patients_one_stored_version_each(spark, odd_dir, duck_odd):
    rows = ingest.current_patients(spark, odd_dir).collect()
    stored = _stored_rows(duck_odd, "patients")
    n = duck_odd.execute("SELECT COUNT(DISTINCT patient_id) FROM patients").fetchone()[0]
    assert len(rows) == n
    assert all(tuple(r) in stored for r in rows)
    latest = dict(duck_odd.execute("SELECT patient_id, max(updated_at) FROM patients GROUP BY 1")
                  .fetchall())
    assert all(r.updated_at == latest[r.patient_id] for r in rows)


def test_ingest_counts_add_up(spark, odd_dir, duck_odd, tmp_path):
    out = str(tmp_path / "ingest")
    stats = {r.table_name: r for r in ingest.ingest_clinical_tables(
        spark, odd_dir, out, "2026-01-10 00:00:00").collect()}
    assert len(stats) == 12
    for name, r in stats.items():
        stored = duck_odd.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        assert r.rows_read == stored
        assert r.rows_written == r.rows_read - r.rows_quarantined - r.repeats_dropped
        written = spark.read.parquet(f"{out}/tables/{name}")
        assert written.count() == written.distinct().count() == r.rows_written
    enc = stats["encounters"]
    nulls = duck_odd.execute("SELECT COUNT(*) FROM encounters WHERE encounter_id IS NULL "
                             "OR patient_id IS NULL").fetchone()[0]
    assert enc.rows_quarantined == nulls
