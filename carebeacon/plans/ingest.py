"""Data-management jobs: typed ingestion, integrity report, current-row upserts
and note reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.dates import as_timestamp
from carebeacon.operators import quality, versions
from carebeacon.session import fresh_dir
from carebeacon.sources.schemas import NOT_NULL, SOURCE_TABLES
from carebeacon.sources.tables import ClinicalTables, conform, table_path
from carebeacon.sources.versioned import read_current, write_next_version

INGEST_SCHEMA = ("table_name string, rows_read bigint, rows_quarantined bigint, "
                 "repeats_dropped bigint, rows_written bigint")


def ingest_table(spark: SparkSession, source: str, table: str, output_dir: str,
                 run_ts: dt.datetime) -> tuple[int, int, int, int]:
    """Type one raw table, quarantine NOT NULL breaks, drop exact repeats, write it.

    Writes ``<output_dir>/tables/<table>`` and ``<output_dir>/quarantine/<table>``,
    which must not exist yet: a run that was stopped is started again with another
    folder, and nothing is overwritten.  Returns
    (rows_read, rows_quarantined, repeats_dropped, rows_written).
    """
    raw = spark.read.parquet(source)
    typed = conform(raw, table, run_ts)
    complete = F.lit(True)
    for c in NOT_NULL[table]:
        complete = complete & F.col(c).isNotNull()
    q_path = f"{output_dir}/quarantine/{table}"
    t_path = f"{output_dir}/tables/{table}"
    typed.where(~complete).write.parquet(q_path)
    typed.where(complete).dropDuplicates().write.parquet(t_path)
    rows_read = raw.count()
    quarantined = spark.read.parquet(q_path).count()
    written = spark.read.parquet(t_path).count()
    return rows_read, quarantined, rows_read - quarantined - written, written


def ingest_clinical_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Ingest the twelve source tables into typed tables and report per-table counts."""
    out = output_dir or fresh_dir(spark, "ingest")
    ts = as_timestamp(run_ts) if run_ts is not None else dt.datetime.now().replace(microsecond=0)
    rows = [(t, *ingest_table(spark, table_path(data_dir, t), t, out, ts))
            for t in SOURCE_TABLES]
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts for every declared key, NOT NULL and foreign-key rule."""
    t = ClinicalTables(spark, data_dir)
    return quality.constraint_violations({name: t.table(name) for name in SOURCE_TABLES})


def upsert_current(spark: SparkSession, table_path_: str, load: DataFrame, key: str,
                   order) -> DataFrame:
    """Merge ``load`` into the versioned current table at ``table_path_`` and return it."""
    current = read_current(spark, table_path_)
    merged = versions.upsert_latest(current, load, key, order)
    return spark.read.parquet(write_next_version(merged, table_path_))


def current_encounters(spark: SparkSession, data_dir: str,
                       table: str | None = None) -> DataFrame:
    """Upsert the encounter load into the current-encounters table (latest load wins)."""
    load = ClinicalTables(spark, data_dir).encounters
    return upsert_current(spark, table or fresh_dir(spark, "current_encounters"), load,
                          "encounter_id", versions.encounter_order())


def current_patients(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the patient load into the current-patients table (latest update wins)."""
    load = ClinicalTables(spark, data_dir).patients
    return upsert_current(spark, table or fresh_dir(spark, "current_patients"), load,
                          "patient_id", versions.patient_order())


NOTE_COLUMNS = ("note_id", "patient_id", "encounter_id", "note_date", "note_type",
                "author_role", "note_text")


def notes_of(notes: DataFrame, patient_id: str | None = None) -> DataFrame:
    """One patient's notes (exact id), or everyone's when ``patient_id`` is None."""
    out = notes.select(*NOTE_COLUMNS)
    if patient_id is not None:
        out = out.where(F.col("patient_id") == F.lit(patient_id))
    return out


def load_notes(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    """Notes with metadata, newest first (undated first), ties by note_id."""
    notes = notes_of(ClinicalTables(spark, data_dir).clinical_notes, patient_id)
    return notes.orderBy(F.col("note_date").desc_nulls_first(), F.col("note_id").asc())


def patients_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient ids that have at least one note, whatever its content."""
    return ClinicalTables(spark, data_dir).clinical_notes.select("patient_id").distinct()
