"""Reports and audits, on rows worked out by hand or compared with a plain computation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carebeacon.plans import audits, features, reports
from carebeacon.sources.tables import ClinicalTables
from conftest import rows_of_duck, rows_of_spark

DATES = [dt.date(2024, 5, 31), dt.date(2025, 3, 31), dt.date(2025, 6, 30)]


def test_features_of_several_dates_equal_those_of_each(spark, odd_dir):
    tables = ClinicalTables(spark, odd_dir)
    together = features.features_over_dates(tables, DATES, labels=True).cache()
    for day in DATES:
        alone = features.training_data(spark, odd_dir, day, point_in_time=True).select(
            *features.FEATURE_COLUMNS, "label_homeless_risk_90d").distinct()
        mine = together.where(F.col("as_of") == F.lit(day)).drop("as_of").distinct()
        assert rows_of_spark(mine) == rows_of_spark(alone)


def test_drift_counts_missing_values_apart(spark):
    old, new = DATES[1:]
    rows = [(old, float(i), None) for i in range(100)] + [(new, float("nan"), 1), (new, 5.0, 3), (new, None, None)]
    table = spark.createDataFrame(rows, "as_of date, x double, n int")
    got = {r.feature: r for r in reports.feature_drift(table, ("x", "n"), {"before": old, "after": new}).collect()}
    x, n = got["x"], got["n"]
    assert (x.null_share_before, x.mean_before, x.mean_after, x.p50_after) == (0, 49.5, 5, 5)
    assert abs(x.null_share_after - 2 / 3) < 1e-12 and abs(x.p10_before - 9) <= 1 and abs(x.p90_before - 89) <= 1
    assert (n.null_share_before, n.mean_before, n.p50_before, n.mean_after) == (1, None, None, 2)
    swapped = reports.feature_drift(table, ("x",), {"before": new, "after": old}).first()
    assert (swapped.mean_before, swapped.p10_after) == (x.mean_after, x.p10_before)


def test_subgroups_through_the_views(spark, sf001, duck_sf001):
    got = reports.subgroup_risk_profile(spark, sf001)
    training = spark.table(reports.TRAINING_VIEW)
    assert spark.table(reports.FEATURE_VIEW).columns == list(features.FEATURE_COLUMNS)
    columns = ["gender", "insurance_status", "is_high_risk_zip", "historical_risk_score", "label_homeless_risk_90d"]
    duck_sf001.register("training", training.select(*columns).toPandas())
    one = """SELECT '{0}', CAST({0} AS VARCHAR), COUNT(*), AVG(label_homeless_risk_90d),
             AVG(historical_risk_score) FILTER (NOT isnan(historical_risk_score)) FROM training GROUP BY {0}"""
    want = rows_of_duck(duck_sf001, " UNION ALL ".join(one.format(c) for c in columns[:3]))
    assert rows_of_spark(got) == want
    assert {r["dimension"]: r["n"] for r in got.groupBy("dimension").agg(F.sum("rows").alias("n")).collect()} == \
        dict.fromkeys(columns[:3], training.count())


def test_rules_match_exactly_or_nearly(spark):
    rules = spark.createDataFrame([("ER",), ("ER",), ("er",), ("Ward",), ("Idle",), ("Ärzte",)], "line string")
    visits = [("e1", "ER"), ("e1", "ER"), ("e2", " Er "), ("e2", "eR"), ("e3", "er"), ("e4", "WARD"), ("e4", "Ward"),
              ("e5", None), ("e6", "E R"), ("e7", "Ward\t"), ("e8", "äRZTE"), ("e9", "ÄRZTE ")]
    records = spark.createDataFrame(visits, "encounter_id string, service_line string")
    got = {tuple(r) for r in audits.rule_matches(rules, "line", records, "service_line").collect()}
    assert got == {("ER", 1, 1), ("er", 1, 1), ("Ward", 1, 1), ("Idle", 0, 0), ("Ärzte", 0, 1)}


def test_citations_are_checked_per_stored_row(spark):
    stored = [("s1", "p", ["a", "b", "a", None, "x", "q"]), ("s1", "p", ["a", "b", "a", None, "x", "q"]),
              ("s2", "p", None), ("s3", "p", []), ("s4", "nobody", ["a"]), ("s5", "q", ["q"])]
    summaries = spark.createDataFrame(stored, "summary_id string, patient_id string, source_note_ids array<string>")
    notes = spark.createDataFrame([("p", "a"), ("p", "a"), ("p", "b"), ("q", "q")], "patient_id string, note_id string")
    ranked = notes.where("note_id != 'b'").distinct()
    got = sorted((tuple(r) for r in audits.citation_shares(summaries, notes, ranked).collect()), key=str)
    assert got == [("s1", "p", 4, 2, 1, 0.25)] * 2 + [
        ("s2", "p", 0, 0, 0, None), ("s3", "p", 0, 0, 0, None), ("s4", "nobody", 1, 0, 0, 0.0), ("s5", "q", 1, 1, 1, 1.0)]


WORKLIST_SQL = """
WITH scores AS (SELECT patient_id, MAX(risk_score) AS risk_score FROM patient_risk_scores
                WHERE risk_score BETWEEN 0 AND 1 AND patient_id IN (SELECT patient_id FROM patients) GROUP BY 1),
visits AS (SELECT DISTINCT patient_id, encounter_id, service_line, facility_name FROM encounters
           WHERE admit_date >= TIMESTAMP '2024-06-30'),
latest AS (SELECT * FROM summaries WHERE summary_text IS NOT NULL QUALIFY row_number() OVER (
           PARTITION BY patient_id ORDER BY generated_at DESC NULLS LAST, summary_id DESC, summary_text DESC) = 1)
SELECT s.patient_id, s.risk_score,
  (SELECT COUNT(*) > 0 FROM social_flags f WHERE f.patient_id = s.patient_id AND is_active
   AND flag_type = 'homelessness')::INT,
  (SELECT COUNT(*) > 0 FROM social_flags f WHERE f.patient_id = s.patient_id AND is_active
   AND flag_type = 'housing_unstable')::INT,
  (SELECT COUNT(DISTINCT encounter_id) FROM visits v WHERE v.patient_id = s.patient_id AND service_line = 'Emergency'),
  (SELECT COUNT(DISTINCT encounter_id) FROM visits v WHERE v.patient_id = s.patient_id
   AND facility_name IN (SELECT facility_name FROM config_homeless_facilities)),
  l.summary_text, l.generated_at
FROM scores s LEFT JOIN latest l USING (patient_id) WHERE s.risk_score > 0.7
"""


def test_worklist_equals_its_plain_query(spark, odd_dir, duck_odd):
    duck_odd.execute(f"CREATE OR REPLACE VIEW summaries AS SELECT * FROM read_parquet('{odd_dir}/rag_summaries.parquet')")
    want = rows_of_duck(duck_odd, WORKLIST_SQL)
    assert want and rows_of_spark(reports.high_risk_worklist(spark, odd_dir)) == want
