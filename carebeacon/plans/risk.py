"""Risk-model jobs: training set preparation, fitting, scoring and evaluation.

Training uses point-in-time features at ``train_as_of`` (2025-06-30 by
default), so that no row dated on or after the reporting date leaks into a
feature, with the 90-day forward label.  Scoring uses point-in-time features
at ``score_as_of`` (2025-12-31 by default).  The 21 model inputs are the
numeric feature-table columns; ``use_prior_score`` adds the stored prior score
as a 22nd input for both training and scoring.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.bands import band_scorer
from carebeacon.functions.dates import as_date, as_timestamp, date_lit, timestamp_lit
from carebeacon.operators import features as ops
from carebeacon.operators import metrics
from carebeacon.operators import model as m
from carebeacon.plans.features import (
    MODEL_FEATURES, CohortTables, feature_table, features_over_dates, training_frame)
from carebeacon.session import fresh_dir, shared_dir
from carebeacon.sources import sinks
from carebeacon.sources.tables import ClinicalTables
from carebeacon.sources.versioned import read_current

log = logging.getLogger(__name__)

TRAIN_AS_OF = dt.date(2025, 6, 30)
SCORE_AS_OF = dt.date(2025, 12, 31)
LABEL = "label_homeless_risk_90d"
PRIOR_SCORE = "historical_risk_score"


def model_features(use_prior_score: bool = False) -> tuple[str, ...]:
    return MODEL_FEATURES + ((PRIOR_SCORE,) if use_prior_score else ())


def training_rows(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF,
                  point_in_time: bool = True) -> DataFrame:
    return training_frame(ClinicalTables(spark, data_dir), as_date(as_of), point_in_time)


def prior_scores(scores: DataFrame) -> DataFrame:
    """Each patient's highest stored score that is a number."""
    return scores.where(F.col("risk_score").isNotNull() & ~F.isnan("risk_score")).groupBy("patient_id").agg(
        F.max("risk_score").alias(PRIOR_SCORE))


def scoring_rows(tables: ClinicalTables, as_of: dt.date, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Point-in-time feature rows at ``as_of``, with the prior score if it is among ``features``."""
    rows = feature_table(tables, as_of, point_in_time=True)
    if PRIOR_SCORE in features:
        rows = rows.join(prior_scores(tables.patient_risk_scores), "patient_id", "left")
    return rows


def train(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF, use_prior_score: bool = False,
          partitions: int = m.TRAINING_PARTITIONS) -> tuple[m.RiskModel, DataFrame]:
    """Fit the forest on point-in-time training rows; returns (model, training rows).

    The training rows are checkpointed to the shared checkpoint folder, so the
    fit, the statistics and any later in-sample scoring read them without
    recomputing the features, and an executor loss cannot lose them.  ``partitions`` is the
    least number of tasks that train; many patients add more.
    """
    shared_dir(spark)
    rows = training_rows(spark, data_dir, as_of).checkpoint()
    model = m.fit_risk_model(rows, model_features(use_prior_score), LABEL, partitions)
    return model, rows


# --------------------------------------------------------------------------- inputs

def feature_matrix(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF) -> DataFrame:
    """(patient_id, 21 ordered features with NULL/NaN as 0, label) per training row."""
    return m.feature_matrix(training_rows(spark, data_dir, as_of), MODEL_FEATURES, LABEL)


def standardize_features(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF) -> DataFrame:
    """Training features z-scored with training mean and population deviation."""
    rows = training_rows(spark, data_dir, as_of).persist()
    scaling = m.fit_scaling(rows, MODEL_FEATURES)
    return rows.select("patient_id", m.scaled_array(scaling).alias("features_scaled"),
                       F.col(LABEL).cast("int").alias("label"))


def class_weights(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF) -> DataFrame:
    """Balanced per-class weights over the training rows."""
    return m.class_weights(training_rows(spark, data_dir, as_of, point_in_time=False), LABEL)


# --------------------------------------------------------------------------- fit and score

def train_forest(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF,
                 partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """In-sample positive-class probabilities of the fitted forest, per training row."""
    model, rows = train(spark, data_dir, as_of, partitions=partitions)
    return model.probabilities(rows).select(
        "patient_id", F.col(LABEL).cast("int").alias("label"),
        F.col("probability_1").alias("probability"))


def score_patients(spark: SparkSession, data_dir: str, train_as_of=TRAIN_AS_OF,
                   score_as_of=SCORE_AS_OF, partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Score every point-in-time feature row at ``score_as_of`` with a fresh forest."""
    model, rows = train(spark, data_dir, train_as_of, partitions=partitions)
    rows.unpersist()
    tables = ClinicalTables(spark, data_dir)
    return model.score(scoring_rows(tables, as_date(score_as_of), model.features))


def training_metrics(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF,
                     partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """In-sample AUC, training rows, feature count and positive rate of the forest."""
    model, rows = train(spark, data_dir, as_of, partitions=partitions)
    scored = model.probabilities(rows).select(
        F.col("probability_1").alias("score"), F.col(LABEL).alias("label")).persist()
    auc = metrics.exact_auc(scored)
    summary = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(LABEL).cast("double")).alias("r")
                       ).first()
    scored.unpersist()
    rows.unpersist()
    return spark.createDataFrame(
        [(auc, int(summary["n"]), len(model.features), summary["r"])],
        "auc_score double, n_samples bigint, n_features int, positive_rate double")


def feature_importance(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF,
                       partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """The forest's impurity importances, ranked; the top ten are rank <= 10."""
    model, rows = train(spark, data_dir, as_of, partitions=partitions)
    rows.unpersist()
    return model.importances(spark)


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    train_as_of=TRAIN_AS_OF, score_as_of=SCORE_AS_OF,
                    partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Scores of the in-memory model next to those of the same model saved and reloaded."""
    model, rows = train(spark, data_dir, train_as_of, partitions=partitions)
    rows.unpersist()
    path = model.save(model_dir or fresh_dir(spark, "risk_model"))
    reloaded = m.RiskModel.load(path)
    if reloaded.features != model.features:
        raise AssertionError("reloaded model lost its feature order")
    rows = scoring_rows(ClinicalTables(spark, data_dir), as_date(score_as_of))
    before = model.probabilities(rows).withColumnRenamed("probability_1", "score_before")
    both = reloaded.probabilities(before).withColumnRenamed("probability_1", "score_after")
    return both.select("patient_id", "score_before", "score_after")


# --------------------------------------------------------------------------- jobs

def best_score_per_patient(scores: DataFrame) -> DataFrame:
    """One row per patient: the highest score among the patient's rows, re-banded."""
    best = scores.groupBy("patient_id").agg(F.max("risk_score").alias("risk_score"))
    return best.select("patient_id", "risk_score",
                       band_scorer(F.col("risk_score")).alias("risk_category"))


def train_and_score_risk(spark: SparkSession, data_dir: str, train_as_of=TRAIN_AS_OF,
                         score_as_of=SCORE_AS_OF, model_version: str = "v2.0",
                         run_ts=None, output_dir: str | None = None, use_prior_score: bool = False,
                         partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Train, report, score everyone, replace the score table and save the model.

    Writes under ``output_dir`` (a fresh shared folder by default):
    ``model/`` (the bundle), ``training_metrics/``, ``feature_importance/`` and the
    versioned score table ``patient_risk_scores/``.  Returns the written scores:
    one row per distinct patient, a patient with several feature rows keeping
    the highest score.
    """
    out = output_dir or fresh_dir(spark, "risk_run")
    ts = as_timestamp(run_ts) if run_ts is not None else dt.datetime.now().replace(microsecond=0)
    model, rows = train(spark, data_dir, train_as_of, use_prior_score, partitions)
    model.save(f"{out}/model")
    scored = model.probabilities(rows).select(
        F.col("probability_1").alias("score"), F.col(LABEL).alias("label"))
    auc = metrics.exact_auc(scored)
    summary = rows.agg(F.count(F.lit(1)).alias("n"),
                       F.avg(F.col(LABEL).cast("double")).alias("r")).first()
    spark.createDataFrame(
        [(auc, int(summary["n"]), len(model.features), summary["r"])],
        "auc_score_in_sample double, n_samples bigint, n_features int, positive_rate double",
    ).write.parquet(f"{out}/training_metrics")
    top = model.importances(spark).where(F.col("rank") <= 10)
    top.write.parquet(f"{out}/feature_importance")
    log.info("trained risk model: in-sample AUC %s on %s rows", auc, summary["n"])
    rows.unpersist()
    tables = ClinicalTables(spark, data_dir)
    scores = best_score_per_patient(model.score(scoring_rows(tables, as_date(score_as_of), model.features)))
    sinks.save_scores(scores, f"{out}/patient_risk_scores", model_version, ts)
    return read_current(spark, f"{out}/patient_risk_scores")


def score_cohort(spark: SparkSession, data_dir: str, model_path: str,
                 patient_ids: list[str] | DataFrame | None = None, as_of=SCORE_AS_OF) -> DataFrame:
    """Score the listed patients (``None``: everyone) with a saved model bundle.

    One row per distinct listed patient that exists; the highest score wins for
    a patient with several feature rows.  Features are prepared exactly as in
    training by the bundle's own scaler.
    """
    model = m.RiskModel.load(model_path)
    rows = scoring_rows(CohortTables(spark, data_dir, patient_ids), as_date(as_of), model.features)
    return best_score_per_patient(model.score(rows))


def explain_risk_scores(spark: SparkSession, data_dir: str, model_path: str, score_as_of=SCORE_AS_OF,
                        n_factors: int = 5, model_version: str = "v2.0", run_ts=None,
                        output_dir: str | None = None) -> DataFrame:
    """Score everyone with a saved model and say which features raise each score most.

    Replaces the score table ``patient_risk_scores/`` under ``output_dir``, ``top_factors``
    filled, and returns the scores with the contributions of these factors.
    """
    out = output_dir or fresh_dir(spark, "explained_scores")
    ts = as_timestamp(run_ts) if run_ts is not None else dt.datetime.now().replace(microsecond=0)
    model = m.RiskModel.load(model_path)
    rows = scoring_rows(ClinicalTables(spark, data_dir), as_date(score_as_of), model.features)
    shared_dir(spark)
    explained = model.explain(rows, n_factors).checkpoint()
    sinks.save_scores(explained, f"{out}/patient_risk_scores", model_version, ts)
    return explained.select("patient_id", "risk_score", "top_factors", "contributions")


LOAD_TIMES = {"patients": "updated_at"} | {t: "created_at" for t in (
    "encounters", "diagnoses", "medications", "labs_vitals", "social_flags", "clinical_notes")}


def touched_patients(tables: ClinicalTables, since: dt.datetime) -> DataFrame:
    """Known patients with a row that was loaded at or after ``since``."""
    new = [getattr(tables, t).where(F.col(loaded) >= timestamp_lit(since)).select("patient_id")
           for t, loaded in LOAD_TIMES.items()]
    return ops.patient_ids(tables.patients).join(reduce(DataFrame.union, new).distinct(), "patient_id", "left_semi")


def nightly_risk_update(spark: SparkSession, data_dir: str, model_path: str, score_table: str, archive: str,
                        since: dt.datetime, run_ts: dt.datetime, as_of=SCORE_AS_OF,
                        model_version: str = "v2.0") -> DataFrame:
    """Score the patients touched by rows loaded since ``since`` and return the merged score table.

    The rows that new scores replace are appended to the table at ``archive``.  Features are
    computed for touched patients only.  A run that was stopped, or has finished, can be repeated:
    it neither loses nor doubles rows.
    """
    path = fresh_dir(spark, "touched_patients")
    touched_patients(ClinicalTables(spark, data_dir), since).write.parquet(path)
    shared_dir(spark)
    fresh = score_cohort(spark, data_dir, model_path, spark.read.parquet(path), as_of).checkpoint()
    sinks.replace_scores(fresh, score_table, archive, model_version, run_ts)
    return read_current(spark, score_table)


BACKTEST_DATES = (dt.date(2024, 9, 30), dt.date(2024, 12, 31), dt.date(2025, 3, 31), dt.date(2025, 6, 30))
OUTCOME_DAYS = 91


def temporal_backtest(spark: SparkSession, data_dir: str, dates: tuple[dt.date, ...] = BACKTEST_DATES,
                      threshold: float = 0.5, partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """How the model would have done at past dates, knowing only what was known then.

    For each date it is trained on the features of 91 days before, whose 90-day outcomes have
    just become known, and measured on what followed the date.  The features of all dates come
    from one scan of the history.  Measures are NULL where they are undefined, all of them if
    the training rows hold one outcome only.
    """
    before = {d: d - dt.timedelta(days=OUTCOME_DAYS) for d in dates}
    shared_dir(spark)
    rows = features_over_dates(ClinicalTables(spark, data_dir), sorted({*dates, *before.values()}), labels=True)
    rows = rows.checkpoint()
    totals = {r.as_of: r for r in rows.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("positives")).collect()}
    results = []
    for day, earlier in before.items():
        auc = precision = recall = None
        of_day = rows.where(F.col("as_of") == date_lit(day))
        try:
            model = m.fit_risk_model(rows.where(F.col("as_of") == date_lit(earlier)), MODEL_FEATURES, LABEL, partitions)
        except m.SingleClassError:
            log.info("no backtest for %s: its training rows hold one outcome only", day)
        else:
            scored = model.probabilities(of_day).select(
                F.col("probability_1").alias("score"), F.col(LABEL).alias("label")).persist()
            auc = metrics.exact_auc(scored)
            precision, recall = metrics.confusion_at(scored, threshold).select("precision", "recall").first()
            scored.unpersist()
        known, then = totals.get(earlier), totals.get(day)
        results.append((day, earlier, known.positives if known else 0, then.n if then else 0,
                        then.positives if then else 0, auc, precision, recall))
    return spark.createDataFrame(
        results, "as_of date, train_as_of date, train_positives bigint, test_rows bigint, "
                 "test_positives bigint, auc double, precision double, recall double")


def score_with_prior_score(spark: SparkSession, data_dir: str, train_as_of=TRAIN_AS_OF, score_as_of=SCORE_AS_OF,
                           model_dir: str | None = None, partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Train with the stored prior score as last input, save the model and score everyone with it.

    ``historical_risk_score`` is the patient's highest stored score; the model reads 0 without one.
    """
    model, _ = train(spark, data_dir, train_as_of, use_prior_score=True, partitions=partitions)
    path = model.save(model_dir or fresh_dir(spark, "risk_model"))
    prior = prior_scores(ClinicalTables(spark, data_dir).patient_risk_scores)
    return score_cohort(spark, data_dir, path, as_of=score_as_of).join(prior, "patient_id", "left").select(
        "patient_id", PRIOR_SCORE, "risk_score", "risk_category")


def holdout_split(rows: DataFrame, held_out_fraction: float = 0.25, salt: int = 7) -> DataFrame:
    """Add ``held_out``: a fixed split by patient holding out about 25% of the rows.

    A patient is held out when a hash of its id falls into that share of all hashes.  So
    all rows of a patient stay together, and the split is the same on every run.
    """
    part = F.pmod(F.xxhash64(F.lit(salt), F.col("patient_id")), F.lit(10_000))
    return rows.withColumn("held_out", part < round(held_out_fraction * 10_000))


def holdout_evaluation(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF,
                       threshold: float = 0.5, partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Out-of-sample AUC, precision and recall with a patient-level split."""
    rows = holdout_split(training_rows(spark, data_dir, as_of)).persist()
    train_rows = rows.where(~F.col("held_out"))
    test_rows = rows.where(F.col("held_out"))
    model = m.fit_risk_model(train_rows, MODEL_FEATURES, LABEL, partitions)
    scored = model.probabilities(test_rows).select(
        F.col("probability_1").alias("score"), F.col(LABEL).alias("label")).persist()
    auc = metrics.exact_auc(scored)
    pr = metrics.confusion_at(scored, threshold).first()
    n_train, n_test = train_rows.count(), scored.count()
    scored.unpersist()
    rows.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, auc, pr["precision"], pr["recall"])],
        "n_train bigint, n_test bigint, auc double, precision double, recall double")


#: name: how ``fit_risk_model`` is called for it
CANDIDATES = {
    "forest_10": {},
    "forest_5": {"forest_params": {"maxDepth": 5}},
    "logistic": {"classifier": LogisticRegression},
}


def select_risk_model(spark: SparkSession, data_dir: str, as_of=TRAIN_AS_OF, model_dir: str | None = None,
                      candidates: dict[str, dict] | None = None, folds: int = 3,
                      partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Compare candidate models by cross-validation, then train and save the best one.

    Patients are dealt into folds by a hash of their id, so no patient is in both the training and
    the test rows.  ``auc`` is measured on a fold by a model of all other folds; it is NULL if
    either part lacks an outcome.  The candidate with the greatest mean is trained on all rows and
    saved to ``model_dir``, ready for ``score_cohort``; ties go to the first name.
    """
    candidates = CANDIDATES if candidates is None else candidates
    shared_dir(spark)
    fold = (F.pmod(F.xxhash64(F.lit("fold"), "patient_id"), F.lit(folds)) + 1).cast("int")
    rows = training_rows(spark, data_dir, as_of).withColumn("fold", fold).checkpoint()
    sizes = {r.fold: r for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("positives")).collect()}

    def auc_of(name: str, k: int) -> float | None:
        if k not in sizes or sizes[k].positives in (0, sizes[k].n):
            return None
        try:
            model = m.fit_risk_model(rows.where(F.col("fold") != k), MODEL_FEATURES, LABEL, partitions, **candidates[name])
        except m.SingleClassError:
            return None
        return metrics.exact_auc(model.probabilities(rows.where(F.col("fold") == k)).select(
            F.col("probability_1").alias("score"), F.col(LABEL).alias("label")))

    measured = {name: [auc_of(name, k) for k in range(1, folds + 1)] for name in sorted(candidates)}

    def mean(name: str) -> float:
        known = [auc for auc in measured[name] if auc is not None]
        return sum(known) / len(known) if known else -1.0

    best = max(measured, key=mean)
    log.info("mean AUC by candidate: %s", {name: mean(name) for name in measured})
    m.fit_risk_model(rows, MODEL_FEATURES, LABEL, partitions, **candidates[best]).save(
        model_dir or fresh_dir(spark, "risk_model"))
    return spark.createDataFrame(
        [(name, k, sizes[k].n if k in sizes else 0, sizes[k].positives if k in sizes else 0, auc, name == best)
         for name, aucs in measured.items() for k, auc in enumerate(aucs, 1)],
        "candidate string, fold int, test_rows bigint, test_positives bigint, auc double, selected boolean")


def risk_band_transitions(spark: SparkSession, data_dir: str, train_as_of=TRAIN_AS_OF,
                          score_as_of=SCORE_AS_OF, partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Patients per (stored prior band, new band); no usable prior score is 'NONE'."""
    model, rows = train(spark, data_dir, train_as_of, partitions=partitions)
    rows.unpersist()
    tables = ClinicalTables(spark, data_dir)
    new = best_score_per_patient(model.score(scoring_rows(tables, as_date(score_as_of), model.features)))
    old = best_score_per_patient(tables.patient_risk_scores.where(
        F.col("risk_score").isNotNull() & ~F.isnan("risk_score")))
    out = (ops.patient_ids(tables.patients)
           .join(old.select("patient_id", F.col("risk_category").alias("old_band")),
                 "patient_id", "left")
           .join(new.select("patient_id", F.col("risk_category").alias("new_band")),
                 "patient_id", "left")
           .select(F.coalesce("old_band", F.lit("NONE")).alias("old_band"),
                   F.coalesce("new_band", F.lit("NONE")).alias("new_band")))
    return out.groupBy("old_band", "new_band").agg(F.count(F.lit(1)).alias("patients"))


def retrain_feedback_rounds(spark: SparkSession, data_dir: str, rounds: int = 3,
                            train_as_of=TRAIN_AS_OF, model_version_prefix: str = "r",
                            output_dir: str | None = None,
                            partitions: int = m.TRAINING_PARTITIONS) -> DataFrame:
    """Train, score and save repeatedly, each round's scores feeding the next.

    The first round uses the stored prior scores as the ``historical_risk_score``
    input; every later round uses the scores the previous round wrote.  Each
    round writes a new version of the score table.  Returns one row per round
    with its training size, in-sample AUC, mean written score and the number of
    patients whose band changed from the previous round.
    """
    out = output_dir or fresh_dir(spark, "feedback_rounds")
    table = f"{out}/patient_risk_scores"
    tables = ClinicalTables(spark, data_dir)
    as_of = as_date(train_as_of)
    prior = tables.patient_risk_scores
    features = model_features(use_prior_score=True)
    results = []
    shared_dir(spark)
    label = ops.forward_label(tables.patients, tables.encounters, tables.facility_rules, as_of)
    labelled = feature_table(tables, as_of, point_in_time=True).join(label, "patient_id", "left").checkpoint()
    for r in range(1, rounds + 1):
        rows = labelled.join(prior.select("patient_id", F.col("risk_score").alias(PRIOR_SCORE)),
                             "patient_id", "left").persist()
        model = m.fit_risk_model(rows, features, LABEL, partitions)
        scored = model.probabilities(rows).select(
            "patient_id", F.col("probability_1").alias("score"), F.col(LABEL).alias("label")).persist()
        auc = metrics.exact_auc(scored)
        fresh = best_score_per_patient(scored.withColumnRenamed("score", "risk_score"))
        changed = (fresh.join(best_score_per_patient(prior.where(F.col("risk_score").isNotNull()))
                              .select("patient_id", F.col("risk_category").alias("before")),
                              "patient_id", "left")
                   .where(~F.col("risk_category").eqNullSafe(F.col("before"))).count())
        sinks.save_scores(fresh, table, f"{model_version_prefix}{r}", dt.datetime.now())
        prior = read_current(spark, table)
        stats = prior.agg(F.count(F.lit(1)).alias("n"), F.avg("risk_score").alias("mean")).first()
        results.append((r, rows.count(), auc, int(stats["n"]), stats["mean"], changed))
        scored.unpersist()
        rows.unpersist()
    return spark.createDataFrame(
        results, "round int, n_train bigint, auc_in_sample double, n_scored bigint, "
                 "mean_score double, band_changes bigint")
