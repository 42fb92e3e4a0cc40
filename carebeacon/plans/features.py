"""Feature, label and training-set jobs over a folder of clinical tables.

Each public function takes ``(spark, data_dir, ...)``, reads only the tables it
needs with their declared schemas and returns a lazy DataFrame.  Parameters
default to the usual reporting date, 2025-06-30.

The feature table has one row per distinct patient version (patient_id, dob,
gender, current_zip, insurance_status) and per matching zip rule, with 26
columns.  Counts and flags are 0 for patients without qualifying rows; age,
average stay, recency, severity and adherence stay NULL then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.dates import DEFAULT_AS_OF, as_date, date_lit
from carebeacon.operators import features as ops
from carebeacon.operators.lookups import bounded_broadcast
from carebeacon.session import fresh_dir
from carebeacon.sources.tables import ClinicalTables

FEATURE_COLUMNS = (
    "patient_id", "dob", "age", "gender", "current_zip", "insurance_status",
    "is_high_risk_zip", "zip_risk_weight",
    "encounters_12mo", "encounters_6mo", "encounters_3mo", "ed_visits_12mo",
    "highrisk_visits_12mo", "homeless_facility_visits_12mo", "avg_los_days_12mo",
    "days_since_last_encounter",
    "has_homelessness_flag", "has_food_insecurity_flag", "has_housing_unstable_flag",
    "avg_sdoh_severity", "unique_diagnoses_count", "medication_adherence_rate",
    "active_medications_count", "abnormal_labs_count_12mo",
    "clinical_notes_count_12mo", "highrisk_notes_count_12mo",
)

# The 21 numeric model inputs, in feature-table order: age and the 20 columns
# from is_high_risk_zip to highrisk_notes_count_12mo.  Ids, dates and the
# demographic text columns are not inputs.
MODEL_FEATURES = ("age",) + FEATURE_COLUMNS[6:]

TRAINING_COLUMNS = FEATURE_COLUMNS + (
    "historical_risk_score", "historical_risk_category", "label_homeless_risk_90d")

_ZERO_FILLED = (
    ops.ENCOUNTER_ZERO + ops.SOCIAL_ZERO
    + ("unique_diagnoses_count", "active_medications_count", "abnormal_labs_count_12mo")
    + ops.NOTE_FEATURES
)


def feature_table(tables: ClinicalTables, as_of: dt.date,
                  point_in_time: bool = False) -> DataFrame:
    """Assemble the 26-column feature table from per-patient aggregates."""
    history = ops.History.of(tables)
    if point_in_time:
        history = ops.history_before(history, as_of)
    out = ops.with_zip_risk(ops.demographics(tables.patients, as_of), tables.zip_rules)
    parts = (
        ops.encounter_features(history.encounters, tables.service_line_rules,
                               tables.facility_rules, as_of),
        ops.social_features(history.social_flags),
        ops.diagnosis_features(history.diagnoses, as_of),
        ops.medication_features(history.medications),
        ops.lab_features(history.labs_vitals, as_of),
        ops.note_features(history.clinical_notes, tables.doc_type_rules, as_of),
    )
    for part in parts:
        out = out.join(part, "patient_id", "left")
    return out.fillna(0, subset=list(_ZERO_FILLED)).select(*FEATURE_COLUMNS)


def _per_patient(spark: SparkSession, data_dir: str, columns: tuple[str, ...],
                 build, zero: tuple[str, ...] = ()) -> DataFrame:
    tables = ClinicalTables(spark, data_dir)
    return ops.for_every_patient(tables.patients, build(tables), zero).select(
        "patient_id", *columns)


# --------------------------------------------------------------------------- single features

def demographics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct patient versions with age in calendar years on ``as_of``."""
    return ops.demographics(ClinicalTables(spark, data_dir).patients, as_date(as_of))


def zip_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's current zip tagged against the zip rules, one row per matched rule."""
    t = ClinicalTables(spark, data_dir)
    return ops.zip_risk(t.patients, t.zip_rules)


def _encounters(spark, data_dir, as_of, columns):
    as_of = as_date(as_of)
    return _per_patient(
        spark, data_dir, columns,
        lambda t: ops.encounter_features(t.encounters, t.service_line_rules,
                                         t.facility_rules, as_of),
        tuple(c for c in columns if c in ops.ENCOUNTER_ZERO))


def encounter_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct encounters admitted since 12, 6 and 3 months before ``as_of``."""
    return _encounters(spark, data_dir, as_of, ops.ENCOUNTER_COUNT_COLUMNS)


def ed_visits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct emergency encounters in the 12-month look-back."""
    return _encounters(spark, data_dir, as_of, ("ed_visits_12mo",))


def highrisk_visits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct encounters in a listed high-risk service line in the 12-month look-back."""
    return _encounters(spark, data_dir, as_of, ("highrisk_visits_12mo",))


def homeless_facility_visits(spark: SparkSession, data_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct encounters at a listed homeless facility in the 12-month look-back."""
    return _encounters(spark, data_dir, as_of, ("homeless_facility_visits_12mo",))


def length_of_stay(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean midnights between admission and discharge over recent discharged stays."""
    return _encounters(spark, data_dir, as_of, ("avg_los_days_12mo",))


def encounter_recency(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days from the latest admission ever to ``as_of`` (negative if later)."""
    return _encounters(spark, data_dir, as_of, ("days_since_last_encounter",))


def social_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active homelessness, food-insecurity and unstable-housing flags of any date."""
    return _per_patient(spark, data_dir, ops.SOCIAL_ZERO,
                        lambda t: ops.social_features(t.social_flags), ops.SOCIAL_ZERO)


def social_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity of active social-determinant flags."""
    return _per_patient(spark, data_dir, ("avg_sdoh_severity",),
                        lambda t: ops.social_features(t.social_flags))


def diagnosis_count(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct diagnosis codes dated in the 12-month look-back."""
    as_of = as_date(as_of)
    return _per_patient(spark, data_dir, ("unique_diagnoses_count",),
                        lambda t: ops.diagnosis_features(t.diagnoses, as_of),
                        ("unique_diagnoses_count",))


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adherence over active medications and the number of active medication records."""
    return _per_patient(spark, data_dir, ops.MEDICATION_FEATURES,
                        lambda t: ops.medication_features(t.medications),
                        ("active_medications_count",))


def abnormal_labs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Abnormal lab rows dated in the 12-month look-back."""
    as_of = as_date(as_of)
    return _per_patient(spark, data_dir, ("abnormal_labs_count_12mo",),
                        lambda t: ops.lab_features(t.labs_vitals, as_of),
                        ("abnormal_labs_count_12mo",))


def abnormal_labs_fanout(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The abnormal-lab count inflated as a single wide join would report it."""
    t = ClinicalTables(spark, data_dir)
    return ops.abnormal_labs_fanout(t.patients, ops.History.of(t), t.facility_rules,
                                    t.service_line_rules, t.doc_type_rules, as_date(as_of))


def note_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct recent notes and those of a listed high-risk document type."""
    as_of = as_date(as_of)
    return _per_patient(spark, data_dir, ops.NOTE_FEATURES,
                        lambda t: ops.note_features(t.clinical_notes, t.doc_type_rules, as_of),
                        ops.NOTE_FEATURES)


def forward_label(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """1 if the patient visits a listed homeless facility in the 90 days from ``as_of``."""
    t = ClinicalTables(spark, data_dir)
    return ops.forward_label(t.patients, t.encounters, t.facility_rules, as_date(as_of))


# --------------------------------------------------------------------------- tables

def write_feature_table(features: DataFrame, path: str) -> str:
    """Write a feature table for one reporting date to ``path``, which must not exist yet."""
    features.write.parquet(path)
    return path


def patient_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     output_path: str | None = None) -> DataFrame:
    """Build, write and return the 26-column feature table for ``as_of``.

    The table goes to ``output_path`` or to a fresh folder under the cluster's
    shared checkpoint folder.
    """
    as_of = as_date(as_of)
    path = output_path or fresh_dir(spark, f"patient_features/as_of={as_of.isoformat()}")
    write_feature_table(feature_table(ClinicalTables(spark, data_dir), as_of), path)
    return spark.read.parquet(path)


def patient_features_point_in_time(spark: SparkSession, data_dir: str,
                                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features from history dated strictly before ``as_of`` only."""
    return feature_table(ClinicalTables(spark, data_dir), as_date(as_of), point_in_time=True)


def cohort_ids(spark: SparkSession, patient_ids: list[str] | DataFrame) -> DataFrame:
    """The distinct ids of a cohort given as a list or as a DataFrame with patient_id."""
    if not isinstance(patient_ids, DataFrame):
        patient_ids = spark.createDataFrame([(p,) for p in patient_ids], "patient_id string")
    return patient_ids.select("patient_id").distinct()


def select_cohort(df: DataFrame, patient_ids: list[str] | DataFrame | None) -> DataFrame:
    """Rows whose patient_id equals a cohort's id exactly; ``None`` keeps everyone.

    The ids travel as a DataFrame, never spliced into SQL; they are broadcast only
    while they are small.
    """
    if patient_ids is None:
        return df
    ids = bounded_broadcast(cohort_ids(df.sparkSession, patient_ids))
    return df.join(ids, "patient_id", "left_semi")


class CohortTables(ClinicalTables):
    """The tables of a folder, those with patients restricted to a cohort."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 patient_ids: list[str] | DataFrame | None) -> None:
        super().__init__(spark, data_dir)
        self.patient_ids = patient_ids

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        return select_cohort(rows, self.patient_ids) if "patient_id" in rows.columns else rows


class DatedTables:
    """The tables of a folder with every patient row standing for several reporting dates.

    ``patient_id`` becomes a pair of the id and a date, so whatever is computed per patient is
    computed for all dates at once, from one scan of each table.  ``as_of`` is the pair's date.
    """

    def __init__(self, tables: ClinicalTables, dates: list[dt.date]) -> None:
        self.as_of = F.col("patient_id")["as_of"]
        self._tables, self._dates = tables, F.array(*map(date_lit, dates))

    def __getattr__(self, name: str) -> DataFrame:
        rows = getattr(self._tables, name)
        if "patient_id" not in rows.columns:
            return rows
        return rows.withColumn("_as_of", F.explode(self._dates)).withColumn(
            "patient_id", F.struct("patient_id", F.col("_as_of").alias("as_of"))).drop("_as_of")


def features_over_dates(tables: ClinicalTables, dates: list[dt.date], labels: bool = False) -> DataFrame:
    """``as_of`` and the point-in-time feature rows of each date, with the forward label if asked."""
    dated = DatedTables(tables, dates)
    rows = feature_table(dated, dated.as_of, point_in_time=True)
    if labels:
        rows = rows.join(ops.forward_label(
            dated.patients, dated.encounters, dated.facility_rules, dated.as_of), "patient_id", "left")
    others = [c for c in rows.columns if c != "patient_id"]
    return rows.select(dated.as_of.alias("as_of"), F.col("patient_id")["patient_id"].alias("patient_id"), *others)


def cohort_features(spark: SparkSession, data_dir: str,
                    patient_ids: list[str] | DataFrame | None = None,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feature rows of the listed patients only (``None`` means every patient)."""
    return feature_table(CohortTables(spark, data_dir, patient_ids), as_date(as_of))


def training_frame(tables: ClinicalTables, as_of: dt.date,
                   point_in_time: bool = False) -> DataFrame:
    """Features joined to every stored prior score row plus the 90-day forward label."""
    feats = feature_table(tables, as_of, point_in_time)
    prior = tables.patient_risk_scores.select(
        "patient_id", F.col("risk_score").alias("historical_risk_score"),
        F.col("risk_category").alias("historical_risk_category"))
    label = ops.forward_label(tables.patients, tables.encounters, tables.facility_rules, as_of)
    return (feats.join(prior, "patient_id", "left")
            .join(label, "patient_id", "left")
            .select(*TRAINING_COLUMNS))


def training_data(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  point_in_time: bool = False) -> DataFrame:
    """The training set: features, the prior stored score and the forward label."""
    return training_frame(ClinicalTables(spark, data_dir), as_date(as_of), point_in_time)
