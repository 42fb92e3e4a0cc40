"""Reports on labels and scoring runs, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from carebeacon.plans import reports

DAY = dt.datetime(2025, 6, 30)


def test_same_day_share_counts_patients_without_later_visit(spark):
    patients = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",), ("e",)], "patient_id string")
    visits = [("a", DAY), ("a", DAY), ("b", DAY + dt.timedelta(hours=23)), ("b", DAY + dt.timedelta(days=1)),
              ("c", DAY + dt.timedelta(days=90)), ("d", DAY + dt.timedelta(days=90, seconds=1)), ("e", None)]
    encounters = spark.createDataFrame(
        [(p, "Shelter", t) for p, t in visits],
        "patient_id string, facility_name string, admit_date timestamp_ntz")
    rules = spark.createDataFrame([("Shelter",), ("Shelter",), (None,)], "facility_name string")
    assert [tuple(r) for r in reports.same_day_share(patients, encounters, rules, DAY.date()).collect()] == [
        (DAY.date(), 3, 1, 1 / 3)]
    assert [tuple(r) for r in reports.same_day_share(
        patients, encounters.limit(0), rules, DAY.date()).collect()] == [(DAY.date(), 0, 0, None)]


def test_score_runs_compare_with_the_run_before(spark):
    later = DAY + dt.timedelta(days=90)
    scores = spark.createDataFrame(
        [("a", 0.3, DAY, "v1"), ("a", 0.3, DAY, "v1"), ("b", 0.75, DAY, "v1"), ("c", None, DAY, "v1"),
         ("a", 0.5, later, "v2"), ("a", 0.25, later, "v2"), ("b", 0.25, later, "v2"), ("c", 0.5, later, "v2"),
         ("d", float("nan"), later, "v2"), ("a", 2.0, later, "v3"), ("a", 0.5, None, "v3")],
        "patient_id string, risk_score double, prediction_date timestamp_ntz, model_version string")
    got = {r["model_version"]: tuple(r)[2:] for r in reports.compare_score_runs(scores).collect()}
    assert got["v1"] == (2, 0.525, 0.5, None, None, None, None)
    assert got["v2"][:1] + got["v2"][2:6] == (3, 0.0, 2, 1, 1)
    assert abs(got["v2"][6] + 0.15) < 1e-12
    assert got["v3"] == (0, None, None, 0, 0, 0, None)
