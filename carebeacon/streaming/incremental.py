"""Incremental maintenance of the feature table as table loads arrive.

Loads are processed in order.  For each load the job

1. appends the load's rows to the accumulated history (one folder per table
   and load, kept if the load is processed again);
2. collects the patients the load touches (any row of any table);
3. recomputes those patients' features from their whole accumulated history,
   which is exact because every feature is a per-patient aggregate;
4. writes a new version of the feature table: untouched rows kept, touched
   patients' rows replaced;
5. records the load as processed, with its latest load time.

A restart skips recorded loads and redoes an unrecorded one from step 1; each
step gives the same result when repeated, so a redone load changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.dates import DEFAULT_AS_OF, as_date
from carebeacon.plans.features import FEATURE_COLUMNS, feature_table
from carebeacon.session import fresh_dir
from carebeacon.sources.schemas import SCHEMAS
from carebeacon.sources.tables import conform
from carebeacon.sources.versioned import committed_folders, read_current, write_next_version, write_once

CHILD_TABLES = ("encounters", "diagnoses", "medications", "labs_vitals", "social_flags",
                "clinical_notes")
TABLES = ("patients",) + CHILD_TABLES
_LOAD = "load="


class FeatureState:
    """Folders of one incremental feature table: history, features and progress."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def history_path(self, table: str) -> str:
        return f"{self.path}/history/{table}"

    def processed(self, spark: SparkSession) -> set[int]:
        return {int(n[len(_LOAD):].split("~")[0]) for n in
                committed_folders(spark, f"{self.path}/progress", _LOAD)}

    def history(self, spark: SparkSession, table: str) -> DataFrame:
        loads = committed_folders(spark, self.history_path(table), _LOAD)
        if not loads:
            return spark.createDataFrame([], SCHEMAS[table])
        return spark.read.schema(SCHEMAS[table]).parquet(
            *[f"{self.history_path(table)}/{n}" for n in loads])

    def features(self, spark: SparkSession) -> DataFrame | None:
        return read_current(spark, f"{self.path}/features")


def apply_load(spark: SparkSession, state: FeatureState, number: int,
               load: dict[str, DataFrame], rules, as_of: dt.date) -> None:
    """Fold one load (table name -> rows) into the state (steps 1-5)."""
    for t in TABLES:
        rows = load.get(t)
        if rows is None:
            rows = spark.createDataFrame([], SCHEMAS[t])
        write_once(conform(rows, t), state.history_path(t), f"{_LOAD}{number:06d}")
    touched = reduce(DataFrame.union, [
        (load[t] if t in load else spark.createDataFrame([], SCHEMAS[t])).select("patient_id")
        for t in TABLES]).distinct()
    # Stored, so that their size is known and few of them are broadcast.
    path = fresh_dir(spark, "touched_patients")
    touched.write.parquet(path)
    touched = spark.read.parquet(path)

    def mine(t: str) -> DataFrame:
        return state.history(spark, t).join(touched, "patient_id", "left_semi")

    view = SimpleNamespace(
        patients=mine("patients"), encounters=mine("encounters"), diagnoses=mine("diagnoses"),
        medications=mine("medications"), labs_vitals=mine("labs_vitals"),
        social_flags=mine("social_flags"), clinical_notes=mine("clinical_notes"),
        zip_rules=rules.zip_rules, facility_rules=rules.facility_rules,
        service_line_rules=rules.service_line_rules, doc_type_rules=rules.doc_type_rules)
    fresh = feature_table(view, as_of)
    current = state.features(spark)
    if current is None:
        merged = fresh
    else:
        merged = current.join(touched, "patient_id", "left_anti").select(*FEATURE_COLUMNS) \
            .unionByName(fresh)
    write_next_version(merged, f"{state.path}/features")
    times = [load[t].select("created_at") for t in TABLES if t in load]
    latest = reduce(DataFrame.union, times).agg(F.max("created_at")).first()[0] if times else None
    write_once(spark.createDataFrame([(number, latest)], "load int, last_load_time timestamp_ntz"),
               f"{state.path}/progress", f"{_LOAD}{number:06d}")


def patient_features_incremental(spark: SparkSession, loads: list[dict[str, str]], rules,
                                 state_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fold every not-yet-processed load, in order, and return the feature table.

    ``loads`` lists, per load, the Parquet folder of each table's rows; ``rules``
    supplies the rule tables (``zip_rules``, ``facility_rules``, ...).
    """
    state = FeatureState(state_path)
    done = state.processed(spark)
    as_of = as_date(as_of)
    for number, paths in enumerate(loads):
        if number in done:
            continue
        load = {t: spark.read.parquet(p) for t, p in paths.items()}
        apply_load(spark, state, number, load, rules, as_of)
    return state.features(spark).select(*FEATURE_COLUMNS)
