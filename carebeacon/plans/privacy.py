"""Erasing patients from every store, and research copies without identities."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeacon.operators.lookups import counted_broadcast, flag_matches
from carebeacon.plans.features import cohort_ids
from carebeacon.plans.notes import read_index
from carebeacon.session import fresh_dir, shared_dir
from carebeacon.sources.schemas import SCHEMAS
from carebeacon.sources.tables import ClinicalTables
from carebeacon.sources.versioned import read_current, write_new_part, write_next_version

log = logging.getLogger(__name__)

NOTE_INDEX = "note_index"
#: Notes go last: until then, a repeated run finds the same notes to withdraw.
PATIENT_STORES = (
    "rag_summaries", "patients", "encounters", "diagnoses", "medications", "labs_vitals", "social_flags",
    "patient_risk_scores", "patient_risk_scores_archive", "clinical_notes")


def citing(summaries: DataFrame, notes: DataFrame) -> DataFrame:
    """The distinct ``source_note_ids`` lists of ``summaries`` that name one of ``notes``."""
    lists = summaries.select("source_note_ids").distinct()
    named = lists.select("source_note_ids", F.explode("source_note_ids").alias("note_id"))
    return named.join(notes, "note_id", "left_semi").select("source_note_ids").distinct()


def erase_patients(spark: SparkSession, store_dir: str, index_path: str,
                   patient_ids: list[str] | DataFrame) -> DataFrame:
    """Remove patients from the tables under ``store_dir`` and from the saved note index.

    Each table is a versioned one, ``<store_dir>/<table>``.  All rows of the patients go.  Their
    notes also leave the index, and summaries of other patients that cite them go too, as their
    text may repeat them.  A store that holds none of this is not written again, so a run that was
    stopped can be repeated and does what was left to do.

    Returns (store, rows_read, rows_removed, rows_left).  Readers see the new versions only, but
    the folders of earlier ones still hold the patients: delete them once no job reads them.
    """
    shared_dir(spark)
    ids = counted_broadcast(cohort_ids(spark, patient_ids).checkpoint())
    withdrawn = read_current(spark, f"{store_dir}/clinical_notes").join(
        ids, "patient_id", "left_semi").select("note_id").distinct().checkpoint()
    withdrawn = counted_broadcast(withdrawn)
    report = []

    def erase(store: str, rows: DataFrame, doomed: dict[str, DataFrame], write, reread) -> None:
        before = left = rows.count()
        if any(rows.join(those, key, "left_semi").limit(1).count() for key, those in doomed.items()):
            kept = rows
            for key, those in doomed.items():
                kept = kept.join(those, key, "left_anti")
            write(kept.select(*rows.columns))
            left = reread().count()
            log.info("%s: %s of %s rows erased", store, before - left, before)
        report.append((store, before, before - left, left))

    # An index row shows a missing patient as the empty text, which names nobody here.
    named = ids.where("patient_id != ''")
    erase(NOTE_INDEX, read_index(spark, index_path), {"note_id": withdrawn, "patient_id": named},
          lambda kept: write_new_part(kept, index_path, replaces=True),
          lambda: read_index(spark, index_path))
    for table in PATIENT_STORES:
        path = f"{store_dir}/{table}"
        rows = read_current(spark, path)
        doomed = {"patient_id": ids}
        if table == "rag_summaries":
            doomed["source_note_ids"] = citing(rows, withdrawn)
        erase(table, rows, doomed, lambda kept: write_next_version(kept, path), lambda: read_current(spark, path))
    return spark.createDataFrame(report, "store string, rows_read bigint, rows_removed bigint, rows_left bigint")


# --------------------------------------------------------------------------- research copies

COPIED = ("patients", "encounters", "diagnoses", "medications", "labs_vitals", "social_flags")
#: Identities, free text and the times of loads.
LEFT_OUT = ("facility_name", "provider_id", "diagnosis_description", "source", "created_at", "updated_at")
MAX_SHIFT_DAYS = 365


def keyed_digest(secret: str, kind: str, value: Column) -> Column:
    """HMAC-SHA-256 of ``value`` as 64 hex digits; NULL stays NULL.

    Each ``kind`` has its own key, so a patient and an encounter with the same id don't match.
    """
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def deidentified(rows: DataFrame, secret: str) -> DataFrame:
    """A clinical table without identities, true dates and free text.

    Ids become keys that only the secret can reproduce.  A patient's dates all move back by the
    same 1 to 365 days, so the time between them stays.  Birth dates, moved as well, become years
    and zip codes their first three characters.  Rows without a patient lose their dates.
    """
    number = F.conv(F.substring(keyed_digest(secret, "shift", F.col("patient_id")), 1, 15), 16, 10).cast("bigint")
    days = (F.pmod(number, F.lit(MAX_SHIFT_DAYS)) + 1).cast("int")
    out = []
    for field in rows.schema.fields:
        name, value = field.name, F.col(field.name)
        if name in LEFT_OUT:
            continue
        if name == "patient_id":
            out.append(keyed_digest(secret, "person", value).alias("person_key"))
        elif name.endswith("_id"):
            kind = name.removesuffix("_id")
            out.append(keyed_digest(secret, kind, value).alias(f"{kind}_key"))
        elif name == "dob":
            out.append(F.year(F.date_sub(value, days)).alias("birth_year"))
        elif name == "current_zip":
            out.append(F.substring(value, 1, 3).alias("zip3"))
        elif isinstance(field.dataType, T.DateType):
            out.append(F.date_sub(value, days).alias(name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            out.append((value - F.make_dt_interval(days)).alias(name))
        else:
            out.append(value)
    return rows.select(*out)


def deidentified_extract(spark: SparkSession, data_dir: str, secret: str, output_dir: str | None = None) -> DataFrame:
    """Write research copies of the structured tables and return that of the encounters.

    The same secret gives the same keys in every table and run.  Encounters tell whether they took
    place at a listed facility, which is all that remains of its name.
    """
    if not secret:
        raise ValueError("a research copy needs a secret, or anyone can reproduce its keys")
    out = output_dir or fresh_dir(spark, "research_copy")
    tables = ClinicalTables(spark, data_dir)
    for name in COPIED:
        rows = tables.table(name)
        if name == "encounters":
            rows = flag_matches(rows, "facility_name", tables.facility_rules, "facility_name", "listed").withColumn(
                "at_listed_facility", F.col("listed").cast("int")).select(
                "patient_id", *[c for c in SCHEMAS[name].names if c != "patient_id"], "at_listed_facility")
        deidentified(rows, secret).write.parquet(f"{out}/{name}.parquet")
    return spark.read.parquet(f"{out}/encounters.parquet").select(
        "person_key", "encounter_key", "admit_date", "discharge_date", "service_line", "discharge_disposition",
        "at_listed_facility")
