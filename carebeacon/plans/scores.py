"""Jobs over the stored risk scores: banding, ranking quality and calibration.

The stored scores are those of the previous scoring run.  Ranking measures pair
each stored score row (non-NULL, non-NaN, patient known) with the patient's
90-day forward label at the reporting date; a patient with two score rows
counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions import bands
from carebeacon.functions.dates import DEFAULT_AS_OF, as_date
from carebeacon.operators import features as ops
from carebeacon.operators import metrics
from carebeacon.sources.tables import ClinicalTables


def _banded(spark: SparkSession, data_dir: str, rule) -> DataFrame:
    scores = ClinicalTables(spark, data_dir).patient_risk_scores
    return scores.select("patient_id", "risk_score", rule(F.col("risk_score")).alias("band"))


def risk_category_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores banded with right-closed intervals; zero gets no band."""
    return _banded(spark, data_dir, bands.band_right_closed)


def risk_category_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores banded with the warehouse rule; anything not below 0.7 is high."""
    return _banded(spark, data_dir, bands.band_warehouse)


def risk_category_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores banded with the scorer's rule; zero is low risk."""
    return _banded(spark, data_dir, bands.band_scorer)


def prior_scores_with_outcome(tables: ClinicalTables, as_of: dt.date) -> DataFrame:
    """(patient_id, score, label) for every usable stored score row."""
    s = F.col("risk_score")
    known = ops.patient_ids(tables.patients)
    scores = (tables.patient_risk_scores.where(s.isNotNull() & ~F.isnan(s))
              .join(known, "patient_id", "left_semi")
              .select("patient_id", s.alias("score")))
    label = ops.forward_label(tables.patients, tables.encounters, tables.facility_rules, as_of)
    return scores.join(label, "patient_id", "inner").withColumnRenamed(
        "label_homeless_risk_90d", "label")


def roc_auc(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact ROC AUC of the stored prior scores against the forward label."""
    scored = prior_scores_with_outcome(ClinicalTables(spark, data_dir), as_date(as_of)).cache()
    try:
        return metrics.auc_table(scored)
    finally:
        scored.unpersist()


def precision_recall(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Precision and recall of the stored prior scores at ``score > threshold``."""
    scored = prior_scores_with_outcome(ClinicalTables(spark, data_dir), as_date(as_of))
    return metrics.confusion_at(scored, threshold)


def score_calibration(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows, mean score and observed label rate per tenth of the score range."""
    scored = prior_scores_with_outcome(ClinicalTables(spark, data_dir), as_date(as_of))
    return metrics.calibration_bins(scored)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of every stored risk score, repeats included."""
    scores = ClinicalTables(spark, data_dir).patient_risk_scores
    return metrics.score_quantiles(scores, "risk_score")
