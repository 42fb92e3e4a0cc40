"""Rule evidence, rule changes, late loads, passages and model choice against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carebeacon.functions.encoder import HashedBagOfWords
from carebeacon.functions.text import passages
from carebeacon.operators import metrics
from carebeacon.operators import model as m
from carebeacon.plans import features, notes, reports, risk, rules
from carebeacon.plans.features import MODEL_FEATURES
from carebeacon.sources.tables import ClinicalTables
from conftest import assert_same_rows, rows_of_spark

AS_OF = dt.date(2025, 6, 30)

EVIDENCE_SQL = """
WITH recent AS (SELECT * FROM encounters WHERE admit_date >= TIMESTAMP '2024-06-30' AND admit_date < TIMESTAMP '2025-06-30'),
seen AS (SELECT 'config_risk_zipcodes' AS rule_table, current_zip AS value, patient_id FROM patients
  UNION SELECT 'config_highrisk_service_lines', service_line, patient_id FROM recent
  UNION SELECT 'config_homeless_facilities', facility_name, patient_id FROM recent
  UNION SELECT 'config_highrisk_doc_types', note_type, patient_id FROM clinical_notes
        WHERE note_date >= TIMESTAMP '2024-06-30' AND note_date < TIMESTAMP '2025-06-30'),
keys AS (SELECT 'config_risk_zipcodes' AS rule_table, zipcode AS value FROM config_risk_zipcodes
  UNION SELECT 'config_highrisk_service_lines', service_line FROM config_highrisk_service_lines
  UNION SELECT 'config_homeless_facilities', facility_name FROM config_homeless_facilities
  UNION SELECT 'config_highrisk_doc_types', doc_type FROM config_highrisk_doc_types),
people AS (SELECT patient_id, patient_id IN (SELECT patient_id FROM encounters
    WHERE admit_date BETWEEN TIMESTAMP '2025-06-30' AND TIMESTAMP '2025-09-28'
    AND facility_name IN (SELECT facility_name FROM config_homeless_facilities WHERE facility_name IS NOT NULL)) AS positive
  FROM (SELECT DISTINCT patient_id FROM patients)),
counted AS (SELECT rule_table, value, COUNT(*) AS patients, COUNT(*) FILTER (positive) AS positives
  FROM seen JOIN people USING (patient_id) WHERE value IS NOT NULL GROUP BY ALL)
SELECT rule_table, value, k.value IS NOT NULL AS is_listed, COALESCE(patients, 0) AS patients,
  COALESCE(positives, 0) AS positives, positives / patients AS positive_rate,
  positives / patients / NULLIF((SELECT AVG(positive::INT) FROM people), 0) AS lift
FROM counted c FULL JOIN (FROM keys WHERE value IS NOT NULL) k USING (rule_table, value)
"""


def test_evidence_equals_its_plain_query(spark, odd_dir, duck_odd, sf001, duck_sf001):
    for folder, duck in ((odd_dir, duck_odd), (sf001, duck_sf001)):
        assert_same_rows(rules.rule_evidence(spark, folder), duck, EVIDENCE_SQL)


def changed_folder(folder: str, target, **tables) -> str:
    """A folder like ``folder`` with other contents for some tables."""
    os.makedirs(target)
    for file in os.listdir(folder):
        if file.removesuffix(".parquet") not in tables:
            os.symlink(f"{folder}/{file}", f"{target}/{file}")
    for name, rows in tables.items():
        rows.write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_late_rows_count_on_one_side_only(spark, odd_dir, sf001, tmp_path):
    for folder in (odd_dir, sf001):
        tables = ClinicalTables(spark, folder)
        early = {name: tables.table(name).where("created_at IS NULL OR created_at < TIMESTAMP_NTZ'2025-06-30'")
                 for name in risk.LOAD_TIMES if name != "patients"}
        known = changed_folder(folder, tmp_path / os.path.basename(folder), **early)
        sides = [features.patient_features_point_in_time(spark, at).select("patient_id", *reports.HISTORY_FEATURES).toPandas()
                 .drop_duplicates("patient_id").set_index("patient_id").sort_index().astype(float) for at in (folder, known)]
        got = {r.feature: r for r in reports.late_load_skew(spark, folder).collect()}
        assert list(got) == list(features.FEATURE_COLUMNS[8:]) and any(r.changed for r in got.values())
        for name, r in got.items():
            a, b = (side[name] for side in sides)
            changed = int(((a.isna() != b.isna()) | ((a - b).abs() > 1e-9)).sum())
            assert (r.changed, r.changed_share) == (changed, changed / len(a))
            for mine, plain in ((r.mean_complete, a.mean()), (r.mean_known, b.mean())):
                assert mine == pytest.approx(plain) if mine is not None else np.isnan(plain)


def test_changed_features_compare_sets_of_values(spark):
    def table(*rows):
        columns = ["patient_id string", *[f"{f} double" for f in rules.RULE_FEATURES]]
        return spark.createDataFrame(list(rows), ", ".join(columns))

    old = table(("same", 1., None, 0., 0., 0.), ("same", 1., .5, 0., 0., 0.), ("weight", 1., .5, 0., 0., 0.), ("all", *[0.] * 5))
    new = table(("same", 1., .5, 0., 0., 0.), ("same", 1., None, 0., 0., 0.), ("same", 1., None, 0., 0., 0.),
                ("weight", 1., .5, 0., 0., 0.), ("weight", 1., None, 0., 0., 0.), ("all", *[1.] * 5))
    got = {r.patient_id: r.changed_features for r in rules.changed_rule_features(old, new).collect()}
    assert got == {"weight": ["zip_risk_weight"], "all": list(rules.RULE_FEATURES)}


def test_chosen_model_scores_a_rule_change(spark, sf001, tmp_path):
    path, small = str(tmp_path / "model"), {"forest_params": {"numTrees": 3, "maxDepth": 2}}
    got = risk.select_risk_model(spark, sf001, model_dir=path, candidates={
        "b": small, "a": small, "logistic": risk.CANDIDATES["logistic"]}).collect()
    aucs = {name: [r.auc for r in got if r.candidate == name] for name in ("a", "b", "logistic")}
    assert aucs["a"] == aucs["b"] and all(len(v) == 3 for v in aucs.values())
    best = max(("a", "b", "logistic"), key=lambda name: np.mean(aucs[name]))
    assert {r.candidate for r in got if r.selected} == {best}
    rows = risk.training_rows(spark, sf001)
    total = rows.count()
    assert sum(r.test_rows for r in got) == 3 * total and all(0.25 < r.test_rows / total < 0.42 for r in got)
    fold = rows.withColumn("second", F.pmod(F.xxhash64(F.lit("fold"), "patient_id"), F.lit(3)) == 1).cache()
    model = m.fit_risk_model(fold.where("NOT second"), MODEL_FEATURES, risk.LABEL, **risk.CANDIDATES["logistic"])
    scored = model.probabilities(fold.where("second")).select(F.col("probability_1").alias("score"), F.col(risk.LABEL).alias("label"))
    assert aucs["logistic"][1] == pytest.approx(metrics.exact_auc(scored), abs=1e-3)

    tables = ClinicalTables(spark, sf001)
    assert rules.rule_change_impact(spark, sf001, path, {"config_risk_zipcodes": tables.zip_rules}).count() == 0
    shelters = tables.facility_rules.where("is_shelter")
    impact = rules.rule_change_impact(spark, sf001, path, {"config_homeless_facilities": shelters}).cache()
    assert impact.count() and {tuple(r.changed_features) for r in impact.collect()} == {("homeless_facility_visits_12mo",)}
    ids = impact.select("patient_id")
    edited = changed_folder(sf001, tmp_path / "edited", config_homeless_facilities=shelters)
    for folder, side in ((sf001, "old"), (edited, "new")):
        assert rows_of_spark(impact.select("patient_id", f"{side}_score", f"{side}_category")) == rows_of_spark(
            risk.score_cohort(spark, folder, path, ids))
    with pytest.raises(ValueError, match="patients"):
        rules.rule_change_impact(spark, sf001, path, {"patients": tables.patients})


def test_nearest_passage_of_each_topic(spark, odd_dir, sf001):
    encode = HashedBagOfWords().encode
    topics = encode(pd.Series(notes.SUMMARY_TOPICS)).astype(float)
    for folder in (odd_dir, sf001):
        best = {}
        for r in ClinicalTables(spark, folder).clinical_notes.where("note_text IS NOT NULL").collect():
            texts = [p.strip(" \u00a0") for line in re.split("[\r\n]", r.note_text) for p in re.split("(?<=[.!?])(?=[ \u00a0])", line)]
            for passage, vector in zip(texts, encode(pd.Series(texts)).astype(float)):
                for i, topic in enumerate(topics, 1):
                    norm = np.linalg.norm(vector) * np.linalg.norm(topic)
                    distance = round(1 - vector @ topic / norm, 6) if norm else 1
                    if distance < 1:
                        at = (r.patient_id, i)
                        best[at] = min(best.get(at, (2,)), (distance, r.note_id, passage))
        got = {(r.patient_id, r.topic_no): (r.distance, r.note_id, r.passage)
               for r in notes.topic_evidence(spark, folder).collect()}
        assert best and got == best


def test_passages_end_at_spaces_after_stops_and_at_line_breaks(spark):
    text = "Dr.X seen. \u00a0Walks!?\u00a0 Home \r\nBP 1.5 ok.\tend."
    got = spark.createDataFrame([(text,)], "t string").select(passages("t")).first()[0]
    assert [p for p in got if p] == ["Dr.X seen.", "Walks!?", "Home", "BP 1.5 ok.\tend."]
