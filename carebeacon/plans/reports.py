"""Operational reports over the feature aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeacon.functions.dates import DEFAULT_AS_OF, as_date, date_lit, midnight_lit, months_before
from carebeacon.operators import features as ops
from carebeacon.operators.lookups import bounded_broadcast, rule_keys
from carebeacon.plans import features
from carebeacon.plans.features import FEATURE_COLUMNS, MODEL_FEATURES, CohortTables, feature_table, features_over_dates
from carebeacon.sources.tables import ClinicalTables


def emergency_zip_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         top: int = 100) -> DataFrame:
    """The ``top`` patients by emergency visits in the last year, with their zip risk.

    A patient is in a high-risk zip when any stored version of the patient
    lists a zip found in the zip rules.  Ties are ordered by patient_id.  The
    cut is a distributed top-k (each task keeps its best ``top`` rows).
    """
    as_of = as_date(as_of)
    t = ClinicalTables(spark, data_dir)
    ed = ops.for_every_patient(
        t.patients,
        ops.encounter_features(t.encounters, t.service_line_rules, t.facility_rules, as_of)
        .select("patient_id", "ed_visits_12mo"),
        ("ed_visits_12mo",))
    zips = rule_keys(t.zip_rules, "zipcode", "_zip")
    listed = (t.patients.select("patient_id", "current_zip")
              .join(zips, F.col("current_zip") == F.col("_zip"), "left")
              .groupBy("patient_id")
              .agg(F.max(F.col("_zip").isNotNull().cast("int")).alias("is_high_risk_zip")))
    top_rows = (ed.where(F.col("ed_visits_12mo") >= 1)
                .join(listed, "patient_id", "left")
                .orderBy(F.desc("ed_visits_12mo"), F.asc("patient_id"))
                .limit(top))
    order = Window.orderBy(F.desc("ed_visits_12mo"), F.asc("patient_id"))
    return top_rows.select(F.row_number().over(order).alias("rank"), "patient_id",
                           "ed_visits_12mo",
                           F.coalesce("is_high_risk_zip", F.lit(0)).alias("is_high_risk_zip"))


def approx_distinct_diagnoses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              lg_config_k: int = 12) -> DataFrame:
    """Per patient, a mergeable HLL estimate of distinct recent diagnosis codes.

    The sketches (``hll_sketch_agg``) merge across tasks, so a patient with a
    huge history is pre-aggregated on the map side; per-period sketches can be
    stored and later combined with ``hll_union_agg``.  Small counts are exact.
    """
    as_of = as_date(as_of)
    t = ClinicalTables(spark, data_dir)
    recent = t.diagnoses.where((F.col("diagnosis_date") >= date_lit(months_before(as_of, 12)))
                               & F.col("icd10_code").isNotNull())
    sketches = recent.groupBy("patient_id").agg(
        F.hll_sketch_agg("icd10_code", lg_config_k).alias("sketch"))
    est = sketches.select("patient_id",
                          F.hll_sketch_estimate("sketch").alias("approx_unique_diagnoses"))
    return ops.for_every_patient(t.patients, est, ("approx_unique_diagnoses",))


def same_day_share(patients: DataFrame, encounters: DataFrame, facility_rules: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """One row: patients with a positive label, and how many owe it to the day ``as_of`` alone.

    Look-backs without an upper bound also count that day's visits, so for these patients
    the features already hold what the label should predict.
    """
    def positives(horizon_days: int, first: dt.date) -> DataFrame:
        return ops.forward_label(patients, encounters, facility_rules, first, horizon_days).where(
            "label_homeless_risk_90d = 1").select("patient_id").distinct()

    later = positives(89, as_of + dt.timedelta(days=1)).withColumn("later", F.lit(1))
    counted = positives(90, as_of).join(later, "patient_id", "left").agg(
        F.count(F.lit(1)).alias("positives"),
        F.count_if(F.col("later").isNull()).alias("same_day_only"))
    return counted.select(date_lit(as_of).alias("as_of"), "positives", "same_day_only",
                          F.try_divide(F.col("same_day_only"), F.col("positives")).alias("same_day_share"))


def label_same_day_share(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of positive labels that rest only on visits on the reporting date itself."""
    t = ClinicalTables(spark, data_dir)
    return same_day_share(t.patients, t.encounters, t.facility_rules, as_date(as_of))


def compare_score_runs(scores: DataFrame) -> DataFrame:
    """Each scoring run in ``scores`` with its mean, and its change since the run before.

    A run is a prediction time and model version.  A patient's score in a run is the highest
    one from 0 to 1; other scores don't count.  The first run has no changes.
    """
    run = ["prediction_date", "model_version"]
    rows = scores.dropna(subset=run)
    runs = rows.select(*run).distinct().select(
        F.struct(*run).alias("run"), F.lag(F.struct(*run)).over(Window.orderBy(*run)).alias("previous"))
    scored = rows.where(F.col("risk_score").between(0, 1)).groupBy(
        F.struct(*run).alias("run"), "patient_id").agg(F.max("risk_score").alias("score"))
    old = scored.select(F.col("run").alias("previous"), "patient_id", F.col("score").alias("old"))

    def level(score: str):
        return (F.col(score) > 0.3).cast("int") + (F.col(score) > 0.7).cast("int")

    def since(value):
        return F.when(F.col("previous").isNotNull(), value)

    # Runs are few and patients many: scores stay spread by patient, and runs without any come last.
    both = scored.join(bounded_broadcast(runs), "run").join(old, ["previous", "patient_id"], "left")
    measured = both.groupBy("run").agg(
        F.count("score").alias("patients"), F.avg("score").alias("mean_score"),
        F.avg((F.col("score") > 0.7).cast("int")).alias("high_risk_share"),
        F.count("old").alias("compared"), F.count_if(level("score") > level("old")).alias("moved_up"),
        F.count_if(level("score") < level("old")).alias("moved_down"),
        F.avg(F.col("score") - F.col("old")).alias("mean_change"))
    return runs.join(measured, "run", "left").fillna(0, ["patients", "compared", "moved_up", "moved_down"]).select(
        "run.*", "patients", "mean_score", "high_risk_share",
        *(since(F.col(c)).alias(c) for c in ("compared", "moved_up", "moved_down", "mean_change")))


def score_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored scoring run, current and archived, compared with the run before it."""
    columns = ["patient_id", "risk_score", "prediction_date", "model_version"]
    current, archived = (spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
                         for name in ("patient_risk_scores", "patient_risk_scores_archive"))
    return compare_score_runs(current.union(archived))


DRIFT_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def feature_drift(rows: DataFrame, features: tuple[str, ...], dates: dict[str, dt.date]) -> DataFrame:
    """One row per feature with its missing share, mean and quantiles at each of ``dates``.

    ``rows`` have ``as_of``; columns end in the names of ``dates``.  Everything comes from one
    aggregate with mergeable quantile summaries (rank error 1/10,000).  NULL and NaN are missing.
    """
    def summary(feature: str) -> Column:
        value = F.when(~F.isnan(F.col(feature).cast("double")), F.col(feature).cast("double"))
        quantiles = F.percentile_approx(value, list(DRIFT_QUANTILES.values()), 10_000)
        return F.struct(
            F.lit(feature).alias("feature"), (1 - F.count(value) / F.count(F.lit(1))).alias("null_share"),
            F.avg(value).alias("mean"), *[quantiles[i].alias(q) for i, q in enumerate(DRIFT_QUANTILES)])

    per_date = rows.groupBy("as_of").agg(F.array(*map(summary, features)).alias("s")).select("as_of", F.inline("s"))
    measures = ["null_share", "mean", *DRIFT_QUANTILES]
    return per_date.groupBy("feature").agg(*[
        F.max(F.when(F.col("as_of") == date_lit(day), F.col(m))).alias(f"{m}_{name}")
        for m in measures for name, day in dates.items()])


def feature_drift_report(spark: SparkSession, data_dir: str, before=dt.date(2025, 3, 31),
                         after=DEFAULT_AS_OF) -> DataFrame:
    """How each model feature's distribution has moved between two reporting dates."""
    dates = {"before": as_date(before), "after": as_date(after)}
    rows = features_over_dates(ClinicalTables(spark, data_dir), sorted(set(dates.values())))
    return feature_drift(rows, MODEL_FEATURES, dates)


HISTORY_FEATURES = FEATURE_COLUMNS[8:]


class LoadedTables(ClinicalTables):
    """The tables of a folder with every patient standing for two: as known now and as known then.

    ``patient_id`` becomes a pair of the id and ``known``.  Rows loaded at or after ``as_of`` belong
    to the first alone.  So one scan of the history serves both.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date) -> None:
        super().__init__(spark, data_dir)
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if "patient_id" not in rows.columns:
            return rows
        sides = F.array(F.lit(False), F.lit(True))
        if name != "patients":
            late = F.col("created_at") >= midnight_lit(self.as_of)
            sides = F.when(late, F.array(F.lit(False))).otherwise(sides)
        return rows.withColumn("_known", F.explode(sides)).withColumn(
            "patient_id", F.struct("patient_id", F.col("_known").alias("known"))).drop("_known")


def late_load_skew(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far rows that were loaded only after ``as_of`` change the features of that date.

    A model trained on such features has seen history that scoring on the day could not have.
    One row per feature; NULL and NaN count as missing.
    """
    as_of = as_date(as_of)
    rows = feature_table(LoadedTables(spark, data_dir, as_of), as_of, point_in_time=True)

    def value(feature: str, known: bool) -> Column:
        number = F.col(feature).cast("double")
        wanted = (F.col("patient_id")["known"] == known) & ~F.isnan(number)
        return F.max(F.when(wanted, number)).alias(f"{feature}_{'known' if known else 'complete'}")

    # All feature rows of a patient agree in these columns.
    patients = rows.groupBy(F.col("patient_id")["patient_id"].alias("id")).agg(
        *[value(f, known) for f in HISTORY_FEATURES for known in (False, True)])

    def summary(feature: str) -> Column:
        complete, known = F.col(f"{feature}_complete"), F.col(f"{feature}_known")
        changed = F.count_if((complete.isNull() != known.isNull()) | (F.abs(complete - known) > 1e-9))
        return F.struct(F.lit(feature).alias("feature"), changed.alias("changed"),
                        F.try_divide(changed, F.count(F.lit(1))).alias("changed_share"),
                        F.avg(complete).alias("mean_complete"), F.avg(known).alias("mean_known"))

    return patients.agg(F.array(*map(summary, HISTORY_FEATURES)).alias("s")).select(F.inline("s"))


FEATURE_VIEW, TRAINING_VIEW = "vw_patient_features", "vw_ml_training_data"


def register_views(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, point_in_time: bool = False) -> None:
    """Offer the feature and training tables to SQL as temporary views of the session."""
    tables = ClinicalTables(spark, data_dir)
    features.feature_table(tables, as_date(as_of), point_in_time).createOrReplaceTempView(FEATURE_VIEW)
    features.training_data(spark, data_dir, as_of, point_in_time).createOrReplaceTempView(TRAINING_VIEW)


SUBGROUP_QUERY = f"""
SELECT CASE WHEN grouping(gender) = 0 THEN 'gender'
            WHEN grouping(insurance_status) = 0 THEN 'insurance_status'
            ELSE 'is_high_risk_zip' END AS dimension,
       CASE WHEN grouping(gender) = 0 THEN gender
            WHEN grouping(insurance_status) = 0 THEN insurance_status
            ELSE CAST(is_high_risk_zip AS STRING) END AS value,
       count(*) AS rows,
       avg(label_homeless_risk_90d) AS positive_rate,
       avg(CASE WHEN NOT isnan(historical_risk_score) THEN historical_risk_score END) AS mean_prior_score
FROM {TRAINING_VIEW}
GROUP BY GROUPING SETS ((gender), (insurance_status), (is_high_risk_zip))
"""


def subgroup_risk_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outcome rate and mean prior score per gender, insurance and zip risk, from the SQL views."""
    register_views(spark, data_dir, as_of)
    return spark.sql(SUBGROUP_QUERY)


def high_risk_worklist(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, above: float = 0.7) -> DataFrame:
    """Known patients with a stored score above ``above``, their warning signs and latest summary.

    Only these patients' rows are read into the visit and flag counts.
    """
    as_of, everyone = as_date(as_of), ClinicalTables(spark, data_dir)
    scores = everyone.patient_risk_scores.where(F.col("risk_score").between(0, 1)).groupBy("patient_id").agg(
        F.max("risk_score").alias("risk_score")).where(F.col("risk_score") > above)
    listed = ops.patient_ids(everyone.patients).join(scores, "patient_id")
    t = CohortTables(spark, data_dir, listed.select("patient_id"))
    visits = ops.encounter_features(t.encounters, t.service_line_rules, t.facility_rules, as_of)
    dated = F.struct(F.col("generated_at").isNotNull().alias("dated"), "generated_at", "summary_id", "summary_text")
    latest = t.table("rag_summaries").where(F.col("summary_text").isNotNull()).groupBy("patient_id").agg(
        F.max(dated).alias("latest"))
    flags = ["has_homelessness_flag", "has_housing_unstable_flag"]
    counts = ["ed_visits_12mo", "homeless_facility_visits_12mo"]
    return (listed.join(ops.social_features(t.social_flags).select("patient_id", *flags), "patient_id", "left")
            .join(visits.select("patient_id", *counts), "patient_id", "left")
            .join(latest, "patient_id", "left").fillna(0, [*flags, *counts])
            .select("patient_id", "risk_score", *flags, *counts, "latest.summary_text", "latest.generated_at"))
