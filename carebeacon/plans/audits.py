"""Audits of configuration and of model output against the clinical tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.operators.lookups import bounded_broadcast
from carebeacon.plans.notes import topk_notes_per_patient
from carebeacon.sources import sinks
from carebeacon.sources.tables import ClinicalTables

#: rule table: (its key, record table, the column the key applies to)
RULES = {
    "config_risk_zipcodes": ("zipcode", "patients", "current_zip"),
    "config_homeless_facilities": ("facility_name", "encounters", "facility_name"),
    "config_highrisk_service_lines": ("service_line", "encounters", "service_line"),
    "config_highrisk_doc_types": ("doc_type", "clinical_notes", "note_type"),
}


def normalised(value: str) -> Column:
    """A value without outer spaces and without the case of A to Z."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(F.col(value)), upper, upper.lower())


def rule_matches(rules: DataFrame, key: str, records: DataFrame, value: str) -> DataFrame:
    """(rule_key, matched, near_missed): distinct records per rule, by the records' first column.

    A record matches a key it equals exactly.  It is nearly missed by a key that it equals but
    for case and outer spaces, if it equals no key exactly.
    """
    keys = rules.where(F.col(key).isNotNull()).select(F.col(key).alias("rule_key")).distinct()
    alike = keys.groupBy(normalised("rule_key").alias("form")).agg(F.collect_set("rule_key").alias("alike"))
    record = records.columns[0]
    found = records.select(F.col(record).alias("record"), F.col(value).alias("value"), normalised(value).alias("form"))
    found = found.join(bounded_broadcast(alike), "form").select(
        "record", F.array_contains("alike", F.col("value")).alias("exact"), "value", F.explode("alike").alias("rule_key"))
    exact, near = F.col("exact") & (F.col("value") == F.col("rule_key")), ~F.col("exact")
    per_record = found.groupBy("rule_key", "record").agg(
        F.max(exact.cast("int")).alias("matched"), F.max(near.cast("int")).alias("near_missed"))
    counts = per_record.groupBy("rule_key").agg(F.sum("matched").alias("matched"), F.sum("near_missed").alias("near_missed"))
    return keys.join(counts, "rule_key", "left").fillna(0)


def rule_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each configured risk rule matches, and misses only through case or spaces."""
    tables = ClinicalTables(spark, data_dir)
    return reduce(DataFrame.union, [
        rule_matches(tables.table(rules), key, tables.table(records), value).select(
            F.lit(rules).alias("rule_table"), "rule_key", "matched", "near_missed")
        for rules, (key, records, value) in RULES.items()])


def citation_shares(summaries: DataFrame, notes: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per row of ``summaries`` the notes it cites, those of its patient and those in ``ranked``.

    Cited notes are looked up once per patient and note.  What is found returns to the summaries
    by patient, so repeated rows are kept.
    """
    cited = F.array_distinct(F.array_compact(F.coalesce("source_note_ids", F.array().cast("array<string>"))))
    rows = summaries.select("summary_id", "patient_id", cited.alias("cited"))
    claims = rows.select("patient_id", F.explode("cited").alias("note_id")).distinct()
    pair = ["patient_id", "note_id"]
    own = claims.join(notes.select(*pair).distinct(), pair).join(
        ranked.select(*pair, F.lit(True).alias("top")), pair, "left")
    known = own.groupBy("patient_id").agg(
        F.collect_list("note_id").alias("own"), F.collect_list(F.when(F.col("top"), F.col("note_id"))).alias("top"))

    def among(notes: str) -> Column:
        return F.coalesce(F.size(F.array_intersect("cited", notes)), F.lit(0)).cast("bigint")

    return rows.join(known, "patient_id", "left").select(
        "summary_id", "patient_id", F.size("cited").cast("bigint").alias("cited"),
        F.when(F.col("own").isNull(), F.lit(0)).otherwise(among("own")).cast("bigint").alias("own"),
        F.when(F.col("top").isNull(), F.lit(0)).otherwise(among("top")).cast("bigint").alias("top_ten")).withColumn(
        "valid_share", F.try_divide(F.col("top_ten").cast("double"), F.col("cited")))


def summary_citation_audit(spark: SparkSession, data_dir: str, summary_path: str | None = None,
                           index_path: str | None = None) -> DataFrame:
    """Check what the stored summaries cite against today's notes and their ranking.

    Summaries come from the table at ``summary_path`` or else from ``data_dir``; with
    ``index_path`` the notes are ranked from the saved index.
    """
    tables = ClinicalTables(spark, data_dir)
    stored = tables.table("rag_summaries") if summary_path is None else sinks.read_summaries(spark, summary_path)
    return citation_shares(stored, tables.clinical_notes, topk_notes_per_patient(spark, data_dir, index_path=index_path))
