"""Per-patient feature aggregates, one child table at a time.

Every child table is reduced to one row per ``patient_id`` *before* it meets
the patient table, so the work per patient is the sum of its child rows, not
their product as in a single wide join.

Distinct counts ("distinct encounters admitted since ...") are computed in two
explicit stages: first one row per (patient, entity) holding per-entity flags,
then a plain sum per patient.  The first stage shuffles on both keys, which
spreads a patient with a huge history over many tasks; the second stage is a
sum, which Spark pre-aggregates on the map side, so even a patient holding a
third of all rows sends one partial row per task.

Look-backs follow the reporting-date convention: a row counts when its date is
at or after the cutoff midnight, with no upper bound.  ``point_in_time``
history (see ``history_before``) removes rows dated on or after ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebeacon.functions.dates import (
    calendar_year_age, date_lit, midnight_lit, midnights_between, months_before)
from carebeacon.operators.lookups import bounded_broadcast, flag_matches, rule_multiplicity, spread_by

EMERGENCY = "Emergency"                       # service line counted as emergency care
FLAG_TYPES = ("homelessness", "food_insecurity", "housing_unstable")
ACTIVE_STATUS = "active"                      # medication status counted as active

DEMOGRAPHIC_COLUMNS = ("patient_id", "dob", "gender", "current_zip", "insurance_status")

ENCOUNTER_COUNT_COLUMNS = ("encounters_12mo", "encounters_6mo", "encounters_3mo")


@dataclass(frozen=True)
class History:
    """The child tables a feature build reads."""
    encounters: DataFrame
    diagnoses: DataFrame
    medications: DataFrame
    labs_vitals: DataFrame
    social_flags: DataFrame
    clinical_notes: DataFrame

    @classmethod
    def of(cls, tables) -> "History":
        return cls(tables.encounters, tables.diagnoses, tables.medications,
                   tables.labs_vitals, tables.social_flags, tables.clinical_notes)


def history_before(history: History, as_of: dt.date) -> History:
    """Keep only child rows dated strictly before ``as_of`` midnight.

    Rows with a NULL date are removed.  A kept stay discharged on or after
    ``as_of`` midnight counts as not discharged yet.
    """
    start = midnight_lit(as_of)
    day = date_lit(as_of)
    enc = (history.encounters.where(F.col("admit_date") < start)
           .withColumn("discharge_date",
                       F.when(F.col("discharge_date") < start, F.col("discharge_date"))))
    return replace(
        history,
        encounters=enc,
        diagnoses=history.diagnoses.where(F.col("diagnosis_date") < day),
        medications=history.medications.where(F.col("prescription_date") < day),
        labs_vitals=history.labs_vitals.where(F.col("lab_date") < day),
        social_flags=history.social_flags.where(F.col("flag_date") < day),
        clinical_notes=history.clinical_notes.where(F.col("note_date") < start),
    )


def _flag(cond: Column) -> Column:
    """A boolean condition as 0/1 with NULL counting as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def patient_ids(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id").distinct()


def for_every_patient(patients: DataFrame, per_patient: DataFrame,
                      zero_columns: tuple[str, ...] = ()) -> DataFrame:
    """Left-join a per-patient aggregate to all distinct patients, zero-filling counts."""
    out = patient_ids(patients).join(per_patient, "patient_id", "left")
    if zero_columns:
        out = out.fillna(0, subset=list(zero_columns))
    return out


# --------------------------------------------------------------------------- demographics

def demographics(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct patient versions with age as a difference of calendar years.

    Partitioning by patient_id first lets the distinct and every later join on
    patient_id share one shuffle of the patient table.
    """
    return (spread_by(patients.select(*DEMOGRAPHIC_COLUMNS), "patient_id").distinct()
            .select("patient_id", "dob", calendar_year_age(F.col("dob"), as_of).alias("age"),
                    "gender", "current_zip", "insurance_status"))


def with_zip_risk(rows: DataFrame, zip_rules: DataFrame) -> DataFrame:
    """Add the zip tag to rows with ``current_zip``: one output row per matching rule row.

    A zip listed twice gives two rows; an unlisted or NULL zip gives one row
    with flag 0 and weight 0.0.
    """
    rules = bounded_broadcast(
        zip_rules.where(F.col("zipcode").isNotNull())
        .select(F.col("zipcode").alias("_zip"), F.col("risk_weight").alias("_weight")))
    return (rows.join(rules, rows["current_zip"] == rules["_zip"], "left")
            .withColumn("is_high_risk_zip", F.col("_zip").isNotNull().cast("int"))
            .withColumn("zip_risk_weight", F.coalesce(F.col("_weight"), F.lit(0.0)))
            .drop("_zip", "_weight"))


def zip_risk(patients: DataFrame, zip_rules: DataFrame) -> DataFrame:
    """Per distinct (patient, zip) and per matching rule row: listed flag and weight."""
    return with_zip_risk(patients.select("patient_id", "current_zip").distinct(), zip_rules)


# --------------------------------------------------------------------------- encounters

ENCOUNTER_FEATURES = (
    "encounters_12mo", "encounters_6mo", "encounters_3mo", "ed_visits_12mo",
    "highrisk_visits_12mo", "homeless_facility_visits_12mo", "avg_los_days_12mo",
    "days_since_last_encounter")
ENCOUNTER_ZERO = ENCOUNTER_FEATURES[:6]


def encounter_features(encounters: DataFrame, service_line_rules: DataFrame,
                       facility_rules: DataFrame, as_of: dt.date) -> DataFrame:
    """Visit counts, length of stay and recency per patient with encounters."""
    cut12 = midnight_lit(months_before(as_of, 12))
    cut6 = midnight_lit(months_before(as_of, 6))
    cut3 = midnight_lit(months_before(as_of, 3))
    enc = encounters.select("patient_id", "encounter_id", "admit_date", "discharge_date",
                            "service_line", "facility_name")
    enc = flag_matches(enc, "service_line", service_line_rules, "service_line", "is_highrisk_line")
    enc = flag_matches(enc, "facility_name", facility_rules, "facility_name", "is_listed_facility")
    in12 = F.col("admit_date") >= cut12
    stay = in12 & F.col("discharge_date").isNotNull()
    los = midnights_between(F.col("admit_date"), F.col("discharge_date"))
    per_encounter = enc.groupBy("patient_id", "encounter_id").agg(
        F.max(_flag(in12)).alias("in12"),
        F.max(_flag(F.col("admit_date") >= cut6)).alias("in6"),
        F.max(_flag(F.col("admit_date") >= cut3)).alias("in3"),
        F.max(_flag(in12 & (F.col("service_line") == EMERGENCY))).alias("ed"),
        F.max(_flag(in12 & F.col("is_highrisk_line"))).alias("hr"),
        F.max(_flag(in12 & F.col("is_listed_facility"))).alias("fac"),
        F.sum(F.when(stay, los)).alias("los_sum"),
        F.count(F.when(stay, F.lit(1))).alias("los_n"),
        F.max("admit_date").alias("last_admit"),
    )
    return per_encounter.groupBy("patient_id").agg(
        F.sum("in12").cast("bigint").alias("encounters_12mo"),
        F.sum("in6").cast("bigint").alias("encounters_6mo"),
        F.sum("in3").cast("bigint").alias("encounters_3mo"),
        F.sum("ed").cast("bigint").alias("ed_visits_12mo"),
        F.sum("hr").cast("bigint").alias("highrisk_visits_12mo"),
        F.sum("fac").cast("bigint").alias("homeless_facility_visits_12mo"),
        F.try_divide(F.sum("los_sum").cast("double"), F.sum("los_n")).alias("avg_los_days_12mo"),
        F.datediff(date_lit(as_of), F.to_date(F.max("last_admit"))).alias("days_since_last_encounter"),
    )


# --------------------------------------------------------------------------- social flags

SOCIAL_FEATURES = ("has_homelessness_flag", "has_food_insecurity_flag",
                   "has_housing_unstable_flag", "avg_sdoh_severity")
SOCIAL_ZERO = SOCIAL_FEATURES[:3]


def social_features(social_flags: DataFrame) -> DataFrame:
    """Active-flag indicators and mean active severity, of any date."""
    active = F.col("is_active")
    return social_flags.groupBy("patient_id").agg(
        *[F.max(_flag((F.col("flag_type") == t) & active)).alias(name)
          for t, name in zip(FLAG_TYPES, SOCIAL_ZERO)],
        F.avg(F.when(active, F.col("severity_score"))).alias("avg_sdoh_severity"),
    )


# --------------------------------------------------------------------------- diagnoses

def diagnosis_features(diagnoses: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct non-null ICD-10 codes dated on or after the 12-month cutoff."""
    recent = diagnoses.where((F.col("diagnosis_date") >= date_lit(months_before(as_of, 12)))
                             & F.col("icd10_code").isNotNull())
    per_code = recent.groupBy("patient_id", "icd10_code").agg(F.count(F.lit(1)).alias("_n"))
    return per_code.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("unique_diagnoses_count"))


# --------------------------------------------------------------------------- medications

MEDICATION_FEATURES = ("medication_adherence_rate", "active_medications_count")


def medication_features(medications: DataFrame) -> DataFrame:
    """Adherence rate over active rows and distinct active medication ids."""
    active = medications.where(F.col("status") == ACTIVE_STATUS)
    per_med = active.groupBy("patient_id", "medication_id").agg(
        F.sum(F.col("adherence_flag").cast("int")).alias("adherent"),
        F.count("adherence_flag").alias("rated"),
    )
    return per_med.groupBy("patient_id").agg(
        F.try_divide(F.sum("adherent").cast("double"), F.sum("rated"))
        .alias("medication_adherence_rate"),
        F.count(F.lit(1)).alias("active_medications_count"),
    )


# --------------------------------------------------------------------------- labs

def lab_features(labs_vitals: DataFrame, as_of: dt.date) -> DataFrame:
    """Abnormal lab rows dated on or after the 12-month cutoff (rows, not ids)."""
    abnormal = labs_vitals.where((F.col("lab_date") >= date_lit(months_before(as_of, 12)))
                                 & (F.col("is_abnormal") == F.lit(True)))
    return abnormal.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("abnormal_labs_count_12mo"))


# --------------------------------------------------------------------------- notes

NOTE_FEATURES = ("clinical_notes_count_12mo", "highrisk_notes_count_12mo")


def note_features(clinical_notes: DataFrame, doc_type_rules: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """Distinct recent notes and those of a listed document type; text is never read."""
    recent = (clinical_notes.select("patient_id", "note_id", "note_type", "note_date")
              .where(F.col("note_date") >= midnight_lit(months_before(as_of, 12))))
    recent = flag_matches(recent, "note_type", doc_type_rules, "doc_type", "is_listed_type")
    per_note = recent.groupBy("patient_id", "note_id").agg(
        F.max(_flag(F.col("is_listed_type"))).alias("hr"))
    return per_note.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("clinical_notes_count_12mo"),
        F.sum("hr").cast("bigint").alias("highrisk_notes_count_12mo"),
    )


# --------------------------------------------------------------------------- label

def forward_label(patients: DataFrame, encounters: DataFrame, facility_rules: DataFrame,
                  as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """1 when the patient visits a listed facility within ``horizon_days`` of ``as_of``.

    Both ends are inclusive midnights.  Patients without such a visit get 0.
    """
    start = midnight_lit(as_of)
    end = midnight_lit(F.date_add(date_lit(as_of), horizon_days))
    keys = bounded_broadcast(facility_rules.where(F.col("facility_name").isNotNull())
                             .select("facility_name").distinct())
    visitors = (encounters.where(F.col("admit_date").between(start, end))
                .join(keys, "facility_name", "left_semi")
                .select("patient_id").distinct()
                .withColumn("label_homeless_risk_90d", F.lit(1)))
    return for_every_patient(patients, visitors, ("label_homeless_risk_90d",))


# --------------------------------------------------------------------------- fan-out

def abnormal_labs_fanout(patients: DataFrame, history: History, facility_rules: DataFrame,
                         service_line_rules: DataFrame, doc_type_rules: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """The abnormal-lab count a single wide join would report, from per-table counts.

    The wide join multiplies each lab row by max(1, n) for every other child
    table joined on patient alone; encounter and note rows themselves fan out
    over matching rule rows.  The product is taken of per-patient counts, so no
    joined row is ever formed.  Arithmetic is in decimal(38, 0); a product
    beyond 38 digits is NULL.
    """
    day12 = date_lit(months_before(as_of, 12))
    ts12 = midnight_lit(months_before(as_of, 12))
    dec = "decimal(38,0)"

    labs = lab_features(history.labs_vitals, as_of)

    sl = rule_multiplicity(service_line_rules, "service_line", "_sl", "_sl_n")
    fa = rule_multiplicity(facility_rules, "facility_name", "_fa", "_fa_n")
    enc = history.encounters.select("patient_id", "service_line", "facility_name")
    enc = (enc.join(sl, enc["service_line"] == sl["_sl"], "left")
              .join(fa, enc["facility_name"] == fa["_fa"], "left"))
    e = enc.groupBy("patient_id").agg(F.sum(
        F.greatest(F.coalesce("_sl_n", F.lit(0)), F.lit(1))
        * F.greatest(F.coalesce("_fa_n", F.lit(0)), F.lit(1))).cast(dec).alias("e"))

    f = history.social_flags.groupBy("patient_id").agg(F.count(F.lit(1)).cast(dec).alias("f"))
    m = history.medications.groupBy("patient_id").agg(F.count(F.lit(1)).cast(dec).alias("m"))
    d = (history.diagnoses.where(F.col("diagnosis_date") >= day12)
         .groupBy("patient_id").agg(F.count(F.lit(1)).cast(dec).alias("d")))
    dt_ = rule_multiplicity(doc_type_rules, "doc_type", "_dt", "_dt_n")
    notes = (history.clinical_notes.select("patient_id", "note_type", "note_date")
             .where(F.col("note_date") >= ts12))
    n = (notes.join(dt_, notes["note_type"] == dt_["_dt"], "left")
         .groupBy("patient_id")
         .agg(F.sum(F.greatest(F.coalesce("_dt_n", F.lit(0)), F.lit(1))).cast(dec).alias("n")))

    one = F.lit(1).cast(dec)
    out = patient_ids(patients)
    for part in (labs, e, f, m, d, n):
        out = out.join(part, "patient_id", "left")
    product = F.coalesce(F.col("abnormal_labs_count_12mo"), F.lit(0)).cast(dec)
    for c in ("e", "f", "m", "d", "n"):
        product = F.try_multiply(product, F.greatest(F.coalesce(F.col(c), one), one))
    return out.select("patient_id", product.cast(dec).alias("abnormal_labs_count_12mo_fanout"))
