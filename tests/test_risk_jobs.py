"""Values of the jobs that train, score, explain and update, on stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carebeacon.operators import metrics
from carebeacon.operators import model as m
from carebeacon.plans import notes, risk
from carebeacon.plans.features import MODEL_FEATURES
from carebeacon.sources import sinks
from carebeacon.sources.tables import ClinicalTables
from carebeacon.sources.versioned import read_current, write_next_version
from conftest import rows_of_spark

RUN, SINCE = dt.datetime(2026, 1, 10), dt.datetime(2025, 12, 1)


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("risk") / "run")
    risk.train_and_score_risk(spark, sf001, run_ts=RUN, output_dir=out)
    return out


def test_training_job_writes_what_it_reports(spark, sf001, trained):
    model = m.RiskModel.load(f"{trained}/model")
    assert model.features == MODEL_FEATURES and model.partitions == m.TRAINING_PARTITIONS
    rows = risk.training_rows(spark, sf001)
    scored = model.probabilities(rows).select(F.col("probability_1").alias("score"), F.col(risk.LABEL).alias("label"))
    written = spark.read.parquet(f"{trained}/training_metrics").first()
    positives = rows.where(f"{risk.LABEL} = 1").count()
    assert (written.n_samples, written.n_features) == (rows.count(), 21)
    assert written.positive_rate == pytest.approx(positives / rows.count())
    assert written.auc_score_in_sample == pytest.approx(metrics.exact_auc(scored))
    top = spark.read.parquet(f"{trained}/feature_importance").orderBy("rank").collect()
    importance = dict(zip(model.features, model.forest.featureImportances.toArray()))
    assert [r.feature for r in top] == sorted(importance, key=lambda f: (-importance[f], f))[:10]
    table = read_current(spark, f"{trained}/patient_risk_scores")
    assert rows_of_spark(table.select("patient_id", "risk_score", "risk_category")) == rows_of_spark(
        risk.score_cohort(spark, sf001, f"{trained}/model"))
    assert [tuple(r) for r in table.select("prediction_date", "model_version").distinct().collect()] == [(RUN, "v2.0")]


def test_factors_are_what_the_score_loses_at_the_mean(spark, sf001, trained, tmp_path):
    model = m.RiskModel.load(f"{trained}/model")
    means = m.fit_scaling(risk.training_rows(spark, sf001), MODEL_FEATURES).means
    got = {r.patient_id: r for r in risk.explain_risk_scores(
        spark, sf001, f"{trained}/model", n_factors=3, run_ts=RUN, output_dir=str(tmp_path / "out")).collect()}
    rows = risk.scoring_rows(ClinicalTables(spark, sf001), risk.SCORE_AS_OF)
    single = rows.groupBy("patient_id").count().where("count = 1").orderBy("patient_id").limit(60).select("patient_id")
    rows = rows.join(single, "patient_id").cache()

    def scores(df):
        return {r.patient_id: r.probability_1 for r in model.probabilities(df).collect()}

    before = scores(rows)
    after = [scores(rows.withColumn(f, F.lit(mean))) for f, mean in zip(MODEL_FEATURES, means)]
    for patient, score in before.items():
        losses = sorted((-(score - changed[patient]), i) for i, changed in enumerate(after)
                        if score - changed[patient] > 1e-12)[:3]
        assert got[patient].risk_score == pytest.approx(score)
        assert got[patient].contributions == pytest.approx([-x for x, _ in losses])
        assert len(got[patient].top_factors) == len(losses)
    table = read_current(spark, str(tmp_path / "out/patient_risk_scores"))
    assert {r.patient_id: r.top_factors for r in table.collect()} == {p: r.top_factors for p, r in got.items()}


def test_nightly_update_can_stop_anywhere_and_run_again(spark, sf001, trained, tmp_path):
    tables, scores, archive = ClinicalTables(spark, sf001), str(tmp_path / "scores"), str(tmp_path / "archive")
    stored = tables.patient_risk_scores
    write_next_version(stored, scores)
    touched = {r.patient_id for r in risk.touched_patients(tables, SINCE).collect()}
    late = {r.patient_id for r in tables.labs_vitals.where(F.col("created_at") >= F.lit(SINCE)).collect()}
    assert touched and late & {r.patient_id for r in tables.patients.collect()} <= touched

    def update():
        return rows_of_spark(risk.nightly_risk_update(
            spark, sf001, f"{trained}/model", scores, archive, SINCE, RUN, model_version="v3"))

    # Stopped after the replaced rows were archived, before the new scores were written.
    old = stored.where(F.col("patient_id").isin(list(touched)))
    old.write.parquet(f"{archive}/{sinks.run_name('v3', RUN)}~first")
    first = update()
    assert [r for r in first if r[0] not in touched] == rows_of_spark(stored.where(~F.col("patient_id").isin(list(touched))))
    new = {r[0]: r[1:3] for r in first if r[0] in touched}
    cohort = risk.score_cohort(spark, sf001, f"{trained}/model", list(touched))
    assert new == {r[0]: r[1:] for r in rows_of_spark(cohort)} and len(new) == sum(r[0] in touched for r in first)
    assert update() == first
    assert rows_of_spark(sinks.read_runs(spark, archive, "patient_risk_scores_archive")) == rows_of_spark(old)


def test_backtest_measures_each_date_and_survives_one_outcome(spark, sf001):
    days = (dt.date(2018, 6, 1), dt.date(2025, 6, 30))
    empty, last = risk.temporal_backtest(spark, sf001, days).collect()
    assert (empty.train_positives, empty.auc, empty.precision, empty.recall) == (0, None, None, None)
    rows, earlier = (risk.training_rows(spark, sf001, d).drop("historical_risk_score", "historical_risk_category")
                     .distinct().cache() for d in (last.as_of, last.train_as_of))
    positive = F.col(risk.LABEL) == 1
    assert (last.test_rows, last.test_positives) == (rows.count(), rows.where(positive).count())
    assert last.train_positives == earlier.where(positive).count() and 0 < last.auc < 1


def test_prior_score_is_the_last_input_of_the_saved_model(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    got = risk.score_with_prior_score(spark, sf001, model_dir=path).collect()
    assert m.RiskModel.load(path).features == (*MODEL_FEATURES, risk.PRIOR_SCORE)
    stored = {}
    for r in ClinicalTables(spark, sf001).patient_risk_scores.where("risk_score >= 0").collect():
        stored[r.patient_id] = max(r.risk_score, stored.get(r.patient_id, 0))
    assert {r.patient_id: r.historical_risk_score for r in got if r.historical_risk_score is not None} == {
        p: s for p, s in stored.items() if p in {r.patient_id for r in got}}


def test_note_job_appends_a_summary_of_every_patient_with_notes(spark, sf0001, tmp_path):
    index, table = str(tmp_path / "index"), str(tmp_path / "summaries")
    got = notes.index_and_summarise_notes(spark, sf0001, index, table, "v7", RUN)
    want = notes.batch_summaries(spark, sf0001).select("patient_id", F.col("summary").alias("summary_text"), "source_note_ids")
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    assert rows_of_spark(sinks.read_summaries(spark, table)) == rows_of_spark(got.select(*sinks.SUMMARY_COLUMNS))
    assert notes.read_index(spark, index).count() == notes.embed_notes(spark, sf0001).count()


def test_a_feedback_round_scores_each_row_once(spark, sf0001, tmp_path, monkeypatch):
    scored, probabilities = spark.sparkContext.accumulator(0), m.RiskModel.probabilities

    def counted(model, rows):
        @F.udf("double")
        def passed(p):
            scored.add(1)
            return p
        return probabilities(model, rows).withColumn("probability_1", passed("probability_1"))

    monkeypatch.setattr(m.RiskModel, "probabilities", counted)
    done = risk.retrain_feedback_rounds(spark, sf0001, rounds=1, output_dir=str(tmp_path / "out"), partitions=2).first()
    assert 0 < done.n_train == scored.value
