"""Declared schemas of the clinical source tables and the two output tables.

Each table lists its columns in declared order with Spark types.  Timestamps are
zone-less (``TimestampNTZType``) so that the session time zone can never move a
reporting-date boundary.  ``FLOAT`` columns are 64-bit doubles.

``DEFAULTS`` holds the declared column defaults, used only when a load omits
the column entirely; an explicit NULL is never replaced.  ``NOT_NULL`` lists the
columns the store declares NOT NULL, ``PRIMARY_KEYS`` the first (key) column
and ``FOREIGN_KEYS`` the parent references.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
B = T.BooleanType()
STR_ARRAY = T.ArrayType(T.StringType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("patient_id", S), ("dob", D), ("gender", S), ("current_zip", S),
        ("insurance_status", S), ("created_at", TS), ("updated_at", TS)),
    "encounters": _schema(
        ("encounter_id", S), ("patient_id", S), ("admit_date", TS),
        ("discharge_date", TS), ("facility_name", S), ("service_line", S),
        ("provider_id", S), ("discharge_disposition", S), ("created_at", TS)),
    "diagnoses": _schema(
        ("diagnosis_id", S), ("encounter_id", S), ("patient_id", S),
        ("icd10_code", S), ("diagnosis_description", S), ("diagnosis_date", D),
        ("is_primary", B), ("created_at", TS)),
    "medications": _schema(
        ("medication_id", S), ("patient_id", S), ("medication_name", S),
        ("prescription_date", D), ("refill_date", D), ("adherence_flag", B),
        ("status", S), ("created_at", TS)),
    "labs_vitals": _schema(
        ("lab_id", S), ("patient_id", S), ("encounter_id", S), ("lab_type", S),
        ("lab_value", DBL), ("lab_unit", S), ("lab_date", D), ("is_abnormal", B),
        ("created_at", TS)),
    "social_flags": _schema(
        ("flag_id", S), ("patient_id", S), ("flag_type", S), ("flag_date", D),
        ("severity_score", DBL), ("source", S), ("is_active", B), ("created_at", TS)),
    "clinical_notes": _schema(
        ("note_id", S), ("patient_id", S), ("encounter_id", S), ("note_date", TS),
        ("note_type", S), ("author_role", S), ("note_text", S), ("created_at", TS)),
    "config_risk_zipcodes": _schema(
        ("zipcode", S), ("risk_weight", DBL), ("description", S),
        ("effective_date", D), ("created_at", TS)),
    "config_homeless_facilities": _schema(
        ("facility_name", S), ("is_shelter", B), ("facility_type", S),
        ("effective_date", D), ("created_at", TS)),
    "config_highrisk_service_lines": _schema(
        ("service_line", S), ("risk_flag", B), ("description", S),
        ("effective_date", D), ("created_at", TS)),
    "config_highrisk_doc_types": _schema(
        ("doc_type", S), ("risk_weight", DBL), ("description", S),
        ("effective_date", D), ("created_at", TS)),
    "patient_risk_scores": _schema(
        ("patient_id", S), ("risk_score", DBL), ("risk_category", S),
        ("prediction_date", TS), ("model_version", S), ("top_factors", STR_ARRAY),
        ("created_at", TS)),
    "rag_summaries": _schema(
        ("summary_id", S), ("patient_id", S), ("summary_text", S),
        ("source_note_ids", STR_ARRAY), ("generated_at", TS), ("model_version", S)),
}

SCHEMAS["patient_risk_scores_archive"] = SCHEMAS["patient_risk_scores"]

SOURCE_TABLES = (
    "patients", "encounters", "diagnoses", "medications", "labs_vitals",
    "social_flags", "clinical_notes", "patient_risk_scores",
    "config_risk_zipcodes", "config_homeless_facilities",
    "config_highrisk_service_lines", "config_highrisk_doc_types",
)

# Declared defaults.  "now" means the run timestamp of the load.
NOW = "now"
DEFAULTS: dict[str, dict[str, object]] = {
    "patients": {"created_at": NOW, "updated_at": NOW},
    "encounters": {"created_at": NOW},
    "diagnoses": {"is_primary": False, "created_at": NOW},
    "medications": {"created_at": NOW},
    "labs_vitals": {"is_abnormal": False, "created_at": NOW},
    "social_flags": {"is_active": True, "created_at": NOW},
    "clinical_notes": {"created_at": NOW},
    "config_risk_zipcodes": {"created_at": NOW},
    "config_homeless_facilities": {"is_shelter": False, "created_at": NOW},
    "config_highrisk_service_lines": {"risk_flag": True, "created_at": NOW},
    "config_highrisk_doc_types": {"created_at": NOW},
    "patient_risk_scores": {"prediction_date": NOW, "created_at": NOW},
    "rag_summaries": {"generated_at": NOW},
}

PRIMARY_KEYS: dict[str, str] = {t: SCHEMAS[t].fields[0].name for t in SOURCE_TABLES}

_PATIENT_CHILDREN = ("encounters", "diagnoses", "medications", "labs_vitals",
                     "social_flags", "clinical_notes", "patient_risk_scores")

NOT_NULL: dict[str, tuple[str, ...]] = {
    t: (PRIMARY_KEYS[t],)
       + (("patient_id",) if t in _PATIENT_CHILDREN and PRIMARY_KEYS[t] != "patient_id" else ())
       + (("encounter_id",) if t == "diagnoses" else ())
    for t in SOURCE_TABLES
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = tuple(
    (t, "patient_id", "patients", "patient_id") for t in _PATIENT_CHILDREN
) + (
    ("diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("labs_vitals", "encounter_id", "encounters", "encounter_id"),
    ("clinical_notes", "encounter_id", "encounters", "encounter_id"),
)
