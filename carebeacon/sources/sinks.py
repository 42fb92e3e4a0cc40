"""Writers for the risk score table and the summary table.

* ``save_scores``   replaces the whole score table with a scored set, stamping
                    one model version and one prediction time (the documented
                    behaviour: saving a cohort erases everyone else).
* ``merge_scores``  the upsert alternative: patients in the new set get their
                    new row, every other stored row stays as it was.
* ``append_summaries`` appends summaries by column name with a derived key.

All three write every declared column of their table, by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.dates import timestamp_lit
from carebeacon.sources.schemas import SCHEMAS
from carebeacon.sources.versioned import committed_folders, read_current, write_next_version, write_once

SCORE_COLUMNS = [f.name for f in SCHEMAS["patient_risk_scores"].fields]
SUMMARY_COLUMNS = [f.name for f in SCHEMAS["rag_summaries"].fields]


def stamp_scores(scores: DataFrame, model_version: str, run_ts: dt.datetime) -> DataFrame:
    """Shape (patient_id, risk_score, risk_category) into the seven score-table columns.

    ``top_factors`` is NULL unless ``scores`` has it.
    """
    ts = timestamp_lit(run_ts)
    factors = F.col("top_factors") if "top_factors" in scores.columns else F.lit(None)
    return scores.select(
        F.col("patient_id").cast("string"),
        F.col("risk_score").cast("double"),
        F.col("risk_category").cast("string"),
        ts.alias("prediction_date"),
        F.lit(model_version).alias("model_version"),
        factors.cast("array<string>").alias("top_factors"),
        ts.alias("created_at"),
    )


def save_scores(scores: DataFrame, path: str, model_version: str,
                run_ts: dt.datetime) -> str:
    """Replace the score table at ``path`` with ``scores``; returns the written folder.

    The new content goes to a new version of the table, so the previous content
    stays readable until the write has committed.
    """
    return write_next_version(stamp_scores(scores, model_version, run_ts), path)


def merge_score_rows(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Existing rows of patients without a fresh score, plus every fresh row."""
    keep = existing.join(fresh.select("patient_id").distinct(), "patient_id", "left_anti")
    return keep.select(*SCORE_COLUMNS).unionByName(fresh.select(*SCORE_COLUMNS))


def merge_scores(path: str, fresh: DataFrame) -> str:
    """Upsert stamped score rows into the score table at ``path`` by patient_id."""
    spark = fresh.sparkSession
    existing = read_current(spark, path)
    if existing is None:
        existing = spark.createDataFrame([], SCHEMAS["patient_risk_scores"])
    return write_next_version(merge_score_rows(existing, fresh), path)


def replace_scores(fresh: DataFrame, path: str, archive: str, model_version: str, run_ts: dt.datetime) -> str:
    """Merge ``fresh`` scores into the score table and append the rows they replace to ``archive``.

    The replaced rows are archived first, once per run.  A run that stops at any point can be
    repeated with the same version and time: it then archives nothing twice and merges the same
    rows again.
    """
    spark = fresh.sparkSession
    stamped = stamp_scores(fresh, model_version, run_ts)
    current = read_current(spark, path)
    if current is not None:
        replaced = current.join(stamped.select("patient_id"), "patient_id", "left_semi").select(*SCORE_COLUMNS)
        write_once(replaced, archive, run_name(model_version, run_ts))
    return merge_scores(path, stamped)


def summary_rows(summaries: DataFrame, model_version: str, run_ts: dt.datetime) -> DataFrame:
    """Summary-table rows for one run: key, patient, text, cited ids, time, version.

    ``summary_id`` is the SHA-256 of patient, version and run time, unique per
    patient and run.
    """
    ts = timestamp_lit(run_ts)
    sid = F.sha2(F.concat_ws("|", F.col("patient_id"), F.lit(model_version),
                             F.lit(run_ts.isoformat(sep=" "))), 256)
    return summaries.select(
        sid.alias("summary_id"),
        F.col("patient_id"),
        F.col("summary").alias("summary_text"),
        F.col("source_note_ids"),
        ts.alias("generated_at"),
        F.lit(model_version).alias("model_version"),
    )


def run_name(model_version: str, run_ts: dt.datetime) -> str:
    """The folder of one run in a table that runs append to."""
    version = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in model_version)
    return f"run={run_ts.strftime('%Y%m%dT%H%M%S%f')}-{version}"


def read_runs(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of all committed runs in the append-only ``table`` at ``path``."""
    runs = [f"{path.rstrip('/')}/{name}" for name in committed_folders(spark, path, "run=")]
    return spark.read.schema(SCHEMAS[table]).parquet(*runs) if runs else spark.createDataFrame([], SCHEMAS[table])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_runs(spark, path, "rag_summaries")


def append_summaries(summaries: DataFrame, path: str, model_version: str,
                     run_ts: dt.datetime) -> DataFrame:
    """Append a run's summaries without errors to the summary table at ``path``.

    Rows carrying an error are not written; fallback summaries are.  A run that was
    stopped or failed can be repeated with the same version and run time; a finished
    one raises ``FileExistsError``, so no rows are doubled.  Returns the rows as
    written in this run, read back from the table.
    """
    if "error" in summaries.columns:
        summaries = summaries.where(F.col("error").isNull())
    name = run_name(model_version, run_ts)
    if committed_folders(summaries.sparkSession, path, f"{name}~"):
        raise FileExistsError(f"{path} already holds the summaries of {name}")
    target = write_once(summary_rows(summaries, model_version, run_ts), path, name)
    return summaries.sparkSession.read.parquet(target)
