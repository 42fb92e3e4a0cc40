"""Four made-up patients whose expected features were worked out by hand.

The reporting date is 2024-06-30: cutoffs 2023-06-30 (12 months), 2023-12-30
(6 months) and 2024-03-30 (3 months); the label window ends 2024-09-28 00:00.
enc1 crosses one midnight in two hours, enc2 and enc3 straddle the 12-month
cutoff, enc4 and enc6 straddle the end of the label window, and pat3 has no
child rows.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from carebeacon.operators import features as ops
from carebeacon.plans.features import feature_table
from carebeacon.sources.schemas import SCHEMAS
from carebeacon.sources.tables import conform

AS_OF = dt.date(2024, 6, 30)
D, T = dt.date, dt.datetime


def _table(spark, name, columns, rows):
    cols = ", ".join(f"{c} {SCHEMAS[name][c].dataType.simpleString()}" for c in columns)
    return conform(spark.createDataFrame(rows, cols), name, T(2024, 7, 1))


@pytest.fixture(scope="module")
def tables(spark):
    t = SimpleNamespace()
    t.patients = _table(spark, "patients", ["patient_id", "dob", "gender", "current_zip",
                                            "insurance_status"], [
        ("pat1", D(1980, 12, 31), "F", "10001", "uninsured"),
        ("pat2", D(2000, 1, 1), "M", "20002", "private"),
        ("pat3", None, None, None, None),
        ("pat4", D(1960, 6, 30), "M", "30003", "public")])
    t.encounters = _table(spark, "encounters", ["encounter_id", "patient_id", "admit_date",
                                                "discharge_date", "facility_name",
                                                "service_line"], [
        ("enc1", "pat1", T(2024, 6, 1, 23), T(2024, 6, 2, 1), "General", "Emergency"),
        ("enc2", "pat1", T(2023, 6, 30), T(2023, 7, 3), "Shelter A", "Addiction Medicine"),
        ("enc3", "pat1", T(2023, 6, 29, 23, 59, 59), None, "General", "Emergency"),
        ("enc4", "pat2", T(2024, 9, 28), None, "Outreach B", "Psychiatry"),
        ("enc5", "pat2", T(2024, 1, 15, 8), T(2024, 1, 15, 17), "General", "Cardiology"),
        ("enc6", "pat4", T(2024, 9, 28, 0, 0, 1), None, "Shelter A", "Cardiology")])
    t.diagnoses = _table(spark, "diagnoses", ["diagnosis_id", "encounter_id", "patient_id",
                                              "icd10_code", "diagnosis_date"], [
        ("dx1", "enc1", "pat1", "F32.9", D(2024, 6, 1)),
        ("dx2", "enc2", "pat1", "F32.9", D(2023, 6, 30)),
        ("dx3", "enc3", "pat1", "I10", D(2023, 6, 29)),
        ("dx4", "enc5", "pat2", None, D(2024, 1, 15))])
    t.medications = _table(spark, "medications", ["medication_id", "patient_id",
                                                  "prescription_date", "adherence_flag",
                                                  "status"], [
        ("med1", "pat1", D(2024, 1, 1), True, "active"),
        ("med2", "pat1", D(2024, 1, 1), False, "active"),
        ("med3", "pat1", D(2024, 1, 1), None, "active"),
        ("med4", "pat1", D(2024, 1, 1), True, "discontinued")])
    t.labs_vitals = _table(spark, "labs_vitals", ["lab_id", "patient_id", "lab_date",
                                                  "is_abnormal"], [
        ("lab1", "pat1", D(2024, 6, 1), True), ("lab2", "pat1", D(2024, 6, 1), False),
        ("lab3", "pat1", D(2023, 1, 1), True), ("lab4", "pat2", D(2024, 1, 15), True)])
    t.social_flags = _table(spark, "social_flags", ["flag_id", "patient_id", "flag_type",
                                                    "flag_date", "severity_score",
                                                    "is_active"], [
        ("flag1", "pat1", "homelessness", D(2020, 1, 1), 0.9, True),
        ("flag2", "pat1", "food_insecurity", D(2024, 1, 1), 0.5, False),
        ("flag3", "pat1", "other", D(2024, 1, 1), 0.3, True),
        ("flag4", "pat2", "housing_unstable", D(2024, 1, 1), None, True),
        ("flag5", "pat4", "food_insecurity", D(2024, 1, 1), 0.4, True)])
    t.clinical_notes = _table(spark, "clinical_notes", ["note_id", "patient_id", "note_date",
                                                        "note_type", "note_text"], [
        ("note1", "pat1", T(2024, 6, 2, 9), "Social Work", "Staying in a shelter."),
        ("note2", "pat1", T(2023, 7, 3, 9), "Discharge Summary", "Follow up in two weeks."),
        ("note3", "pat1", T(2022, 1, 1, 9), "Social Work", "Rent is overdue."),
        ("note4", "pat2", T(2024, 1, 15, 9), "Case Management", "Housing is unstable.")])
    t.zip_rules = _table(spark, "config_risk_zipcodes", ["zipcode", "risk_weight"],
                         [("10001", 0.8), ("30003", None)])
    t.facility_rules = _table(spark, "config_homeless_facilities",
                              ["facility_name", "is_shelter"],
                              [("Shelter A", True), ("Outreach B", False)])
    t.service_line_rules = _table(spark, "config_highrisk_service_lines",
                                  ["service_line", "risk_flag"],
                                  [("Psychiatry", True), ("Addiction Medicine", False)])
    t.doc_type_rules = _table(spark, "config_highrisk_doc_types", ["doc_type", "risk_weight"],
                              [("Social Work", 0.9)])
    return t


EXPECTED = {  # column: (pat1, pat2, pat3, pat4)
    "age": (44, 24, None, 64),
    "is_high_risk_zip": (1, 0, 0, 1),
    "zip_risk_weight": (0.8, 0.0, 0.0, 0.0),
    "encounters_12mo": (2, 2, 0, 1),
    "encounters_6mo": (1, 2, 0, 1),
    "encounters_3mo": (1, 1, 0, 1),
    "ed_visits_12mo": (1, 0, 0, 0),
    "highrisk_visits_12mo": (1, 1, 0, 0),
    "homeless_facility_visits_12mo": (1, 1, 0, 1),
    "avg_los_days_12mo": (2.0, 0.0, None, None),
    "days_since_last_encounter": (29, -90, None, -90),
    "has_homelessness_flag": (1, 0, 0, 0),
    "has_food_insecurity_flag": (0, 0, 0, 1),
    "has_housing_unstable_flag": (0, 1, 0, 0),
    "avg_sdoh_severity": (0.6, None, None, 0.4),
    "unique_diagnoses_count": (1, 0, 0, 0),
    "medication_adherence_rate": (0.5, None, None, None),
    "active_medications_count": (3, 0, 0, 0),
    "abnormal_labs_count_12mo": (1, 1, 0, 0),
    "clinical_notes_count_12mo": (2, 1, 0, 0),
    "highrisk_notes_count_12mo": (1, 0, 0, 0),
}
PATIENTS = ("pat1", "pat2", "pat3", "pat4")


def _by_patient(df):
    return {r.patient_id: r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is b
    return a == pytest.approx(b)


def test_features_match_hand_derived_values(tables):
    got = _by_patient(feature_table(tables, AS_OF))
    assert sorted(got) == list(PATIENTS)
    for col, want in EXPECTED.items():
        for pid, w in zip(PATIENTS, want):
            assert _close(got[pid][col], w), (col, pid, got[pid][col], w)


def test_forward_label_boundaries(tables):
    label = _by_patient(ops.forward_label(tables.patients, tables.encounters,
                                          tables.facility_rules, AS_OF))
    assert [label[p]["label_homeless_risk_90d"] for p in PATIENTS] == [0, 1, 0, 0]


def test_fanout_reproduces_wide_join_count(tables):
    history = ops.History(tables.encounters, tables.diagnoses, tables.medications,
                          tables.labs_vitals, tables.social_flags, tables.clinical_notes)
    got = _by_patient(ops.abnormal_labs_fanout(
        tables.patients, history, tables.facility_rules, tables.service_line_rules,
        tables.doc_type_rules, AS_OF))
    assert [int(got[p]["abnormal_labs_count_12mo_fanout"]) for p in PATIENTS] == [144, 2, 0, 0]


def test_point_in_time_features(tables):
    got = _by_patient(feature_table(tables, AS_OF, point_in_time=True))
    full = _by_patient(feature_table(tables, AS_OF))
    assert got["pat1"] == full["pat1"] and got["pat3"] == full["pat3"]
    p2 = got["pat2"]
    assert (p2["encounters_12mo"], p2["encounters_6mo"], p2["encounters_3mo"]) == (1, 1, 0)
    assert (p2["highrisk_visits_12mo"], p2["homeless_facility_visits_12mo"]) == (0, 0)
    assert p2["days_since_last_encounter"] == 167
    p4 = got["pat4"]
    assert (p4["encounters_12mo"], p4["encounters_6mo"], p4["encounters_3mo"]) == (0, 0, 0)
    assert p4["days_since_last_encounter"] is None
