"""Streaming and incremental jobs: exact final results, restarts, late and repeated rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F
from carebeacon.operators import retrieval as r
from carebeacon.plans.features import FEATURE_COLUMNS, feature_table
from carebeacon.sources.schemas import SCHEMAS
from carebeacon.sources.tables import read_table
from carebeacon.streaming import incremental, notes as sn

D = dt.datetime
AS_OF = dt.date(2025, 6, 30)

ENC = SCHEMAS["encounters"]
LOAD_1 = [
    ("e1", "p1", D(2025, 6, 1, 23), D(2025, 6, 2, 1), "Cedar Row Shelter", "Emergency", None, None,
     D(2025, 6, 3)),
    ("e2", "p1", D(2024, 6, 30), None, "General", "emergency", None, None, D(2025, 6, 3)),
    ("e3", "p2", D(2025, 7, 1), None, "Cedar Row Shelter", "Psychiatry", None, None, None),
]
LOAD_2 = [
    ("e2", "p1", D(2024, 6, 30), D(2024, 7, 2), "General", "Emergency", None, None, D(2025, 7, 1)),
    ("e1", "p1", D(2025, 6, 1, 23), D(2025, 6, 2, 1), "Cedar Row Shelter", "Emergency", None, None,
     D(2025, 6, 3)),
    ("e4", "p3", D(2025, 9, 28), None, "Cedar Row Shelter", None, None, None, D(2025, 10, 1)),
]
LOAD_3 = [  # a late row: admitted long ago, loaded last
    ("e5", "p2", D(2024, 12, 30), None, None, "Emergency", None, None, D(2025, 12, 1)),
    ("e6", "p3", D(2025, 9, 28, 0, 0, 1), None, "Cedar Row Shelter", None, None, None,
     D(2025, 12, 1)),
    ("e7", "p2", D(2025, 7, 2), None, "Cedar Row Shelter", None, None, None, D(2025, 12, 1)),
]


def _land(spark, folder, rows, schema=ENC):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def _rules(spark):
    return spark.createDataFrame([("Cedar Row Shelter", None, None, None, None)],
                                 SCHEMAS["config_homeless_facilities"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_note_stream_index_matches_batch_index(spark, tmp_path):
    schema = SCHEMAS["clinical_notes"]
    loads = [
        [("n1", "p1", None, D(2025, 1, 1), "Social Work", "RN", "Staying in a shelter.",
          D(2025, 1, 2)),
         ("n2", "p1", None, None, None, None, "  ", D(2025, 1, 2))],
        [("n1", "p1", None, D(2025, 1, 1), "Social Work", "RN", "Staying in a shelter.",
          D(2025, 1, 2)),
         ("n3", "p2", "e1", D(2025, 2, 1, 8, 0, 0, 120), "ED Note", None, "Rent — overdue.",
          D(2025, 3, 1)),
         ("n4", "p2", None, None, None, None, None, D(2025, 3, 1))],
    ]
    land, work = str(tmp_path / "land"), str(tmp_path / "work")
    for i, rows in enumerate(loads):
        _land(spark, f"{land}/l{i}", rows, schema)
    got = sn.stream_note_index(spark, land, work)
    again = sn.stream_note_index(spark, land, work)
    everything = spark.createDataFrame(loads[0] + loads[1], schema)
    want = r.index_rows(r.unique_notes(everything))
    assert _rows(got) == _rows(want) == _rows(again)
    dates = {x.note_id: x.note_date for x in got.collect()}
    assert dates == {"n1": "2025-01-01 00:00:00", "n2": "", "n3": "2025-02-01 08:00:00.000120"}


def test_incremental_features_equal_full_rebuild(spark, sf0001, tmp_path):
    tables = ("patients", "encounters", "diagnoses", "medications", "labs_vitals",
              "social_flags", "clinical_notes")
    full = {t: read_table(spark, sf0001, t) for t in tables}
    bounds = [None, D(2024, 1, 1), D(2025, 6, 1), None]
    loads = []
    for i in range(3):
        load = {}
        for t in tables:
            c = F.col("created_at")
            if i == 0:
                cond = c.isNull() | (c < bounds[1])
            elif i == 1:
                cond = (c >= bounds[1]) & (c < bounds[2])
            else:
                cond = c >= bounds[2]
            folder = str(tmp_path / "land" / t / f"load={i}")
            full[t].where(cond).write.mode("overwrite").parquet(folder)
            load[t] = folder
        loads.append(load)
    rules = SimpleNamespace(**{k: read_table(spark, sf0001, v) for k, v in {
        "zip_rules": "config_risk_zipcodes", "facility_rules": "config_homeless_facilities",
        "service_line_rules": "config_highrisk_service_lines",
        "doc_type_rules": "config_highrisk_doc_types"}.items()})
    state = str(tmp_path / "state")
    partial = incremental.patient_features_incremental(spark, loads[:2], rules, state, AS_OF)
    partial_rows = _rows(partial)
    final = incremental.patient_features_incremental(spark, loads, rules, state, AS_OF)
    view = SimpleNamespace(**full, **vars(rules))
    want = feature_table(view, AS_OF).select(*FEATURE_COLUMNS)
    assert _rows(final) == _rows(want)
    assert partial_rows != _rows(final)
    assert _rows(incremental.patient_features_incremental(spark, loads, rules, state, AS_OF)) \
        == _rows(final)
