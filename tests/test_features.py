"""Feature jobs against each other and under changes that must not matter."""

from __future__ import annotations

import datetime as dt

import pytest

from carebeacon.operators import features as ops
from carebeacon.operators import lookups
from carebeacon.plans import features as pf
from carebeacon.sources.tables import read_table

PARTS = [pf.demographics, pf.zip_risk, pf.encounter_counts, pf.ed_visits, pf.highrisk_visits,
         pf.homeless_facility_visits, pf.length_of_stay, pf.encounter_recency, pf.social_flags,
         pf.social_severity, pf.diagnosis_count, pf.medication_features, pf.abnormal_labs,
         pf.note_counts]


@pytest.mark.parametrize("job", PARTS, ids=lambda job: job.__name__)
def test_single_features_agree_with_the_feature_table(spark, odd_dir, features, job):
    rows = job(spark, odd_dir)
    columns = [c for c in rows.columns if c in features.columns]
    assert len(columns) > 1
    assert set(map(tuple, rows.select(columns).collect())) == \
        set(map(tuple, features.select(columns).collect()))


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return pf.patient_features(spark, odd_dir).cache()


def test_cohort_rows_equal_those_of_the_full_table(spark, odd_dir, features):
    ids = features.select("patient_id").distinct().orderBy("patient_id").limit(7)
    want = features.join(ids, "patient_id", "left_semi").select(features.columns)
    got = pf.cohort_features(spark, odd_dir, ids)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_feature_table_never_reads_note_text(spark, sf001):
    plan = pf.patient_features_point_in_time(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "note_text" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "partial_" in plan


def test_look_back_counts_are_nested(spark, sf001):
    df = pf.encounter_counts(spark, sf001)
    bad = df.where("encounters_3mo > encounters_6mo OR encounters_6mo > encounters_12mo "
                   "OR encounters_3mo < 0").count()
    assert bad == 0


def test_later_rows_never_change_point_in_time_features(spark, sf0001):
    """Copies of every child row, re-dated on or after the reporting date, change nothing."""
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    from carebeacon.sources.tables import ClinicalTables

    t = ClinicalTables(spark, sf0001)
    as_of = pf.as_date("2025-06-30")
    date_cols = {"encounters": "admit_date", "diagnoses": "diagnosis_date",
                 "medications": "prescription_date", "labs_vitals": "lab_date",
                 "social_flags": "flag_date", "clinical_notes": "note_date"}
    later = {}
    for name, col in date_cols.items():
        df = t.table(name)
        kind = dict(df.dtypes)[col]
        shifted = F.lit(as_of.isoformat()).cast(kind) if kind == "date" else \
            F.lit("2025-06-30 00:00:00").cast(kind)
        extra = df.withColumn(col, shifted).withColumn(df.columns[0],
                                                       F.concat(F.col(df.columns[0]), F.lit("x")))
        later[name] = df.unionByName(extra)
    grown = SimpleNamespace(
        patients=t.patients, zip_rules=t.zip_rules, facility_rules=t.facility_rules,
        service_line_rules=t.service_line_rules, doc_type_rules=t.doc_type_rules, **later)
    before = sorted(map(tuple, pf.feature_table(t, as_of, point_in_time=True).collect()),
                    key=repr)
    after = sorted(map(tuple, pf.feature_table(grown, as_of, point_in_time=True).collect()),
                   key=repr)
    assert before == after
    assert sorted(map(tuple, pf.feature_table(grown, as_of).collect()), key=repr) != \
        sorted(map(tuple, pf.feature_table(t, as_of).collect()), key=repr)


def test_large_patient_table_keeps_all_shuffle_partitions(spark, sf0001, monkeypatch):
    patients = read_table(spark, sf0001, "patients")
    monkeypatch.setattr(lookups, "SPREAD_BYTES", 0)
    assert ops.demographics(patients, dt.date(2025, 6, 30)).rdd.getNumPartitions() == 8
