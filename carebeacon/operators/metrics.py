"""Quality measures for risk scores against a 0/1 outcome.

* ``exact_auc``            exact ROC AUC, ties counting half, via MLlib's
                           binary-classification metrics with binning disabled
                           (a distributed sort; only per-partition totals reach
                           the driver).
* ``confusion_at``         confusion counts, precision and recall at a threshold.
* ``calibration_bins``     rows, mean score and observed rate per tenth of [0, 1].
* ``score_quantiles``      approximate quantiles within a fixed rank error.

Every function takes a DataFrame with a score column and a label column.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(scored: DataFrame, label: str = "label") -> tuple[int, int]:
    row = scored.agg(F.count_if(F.col(label) == 1).alias("p"),
                     F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def exact_auc(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Probability a random positive outscores a random negative (ties half).

    ``None`` when either class is absent.
    """
    n_pos, n_neg = class_counts(scored, label)
    if n_pos == 0 or n_neg == 0:
        return None
    data = scored.select(F.col(score).cast("double").alias("score"),
                         F.col(label).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def auc_table(scored: DataFrame, score: str = "score", label: str = "label",
              auc_name: str = "auc") -> DataFrame:
    """One row: exact AUC and the class counts."""
    n_pos, n_neg = class_counts(scored, label)
    auc = exact_auc(scored, score, label) if n_pos and n_neg else None
    return scored.sparkSession.createDataFrame(
        [(auc, n_pos, n_neg)], f"{auc_name} double, n_pos bigint, n_neg bigint")


def confusion_at(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                 label: str = "label") -> DataFrame:
    """Confusion counts at ``score > threshold``, with precision and recall."""
    pred = F.col(score) > F.lit(threshold)
    pos = F.col(label) == 1
    counts = scored.agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    return counts.select(
        F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"))


def calibration_bins(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per tenth of [0, 1] (1.0 joins the top bin): rows, mean score, positive rate."""
    s = F.col(score)
    in_range = s.isNotNull() & ~F.isnan(s) & (s >= 0.0) & (s <= 1.0)
    binned = scored.where(in_range).withColumn(
        "bin", F.when(s < 1.0, F.floor(s * 10.0)).otherwise(F.lit(9)).cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"))


QUANTILE_PROBS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def score_quantiles(values: DataFrame, column: str, probs=QUANTILE_PROBS,
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of the row count).

    Each value is a stored value.  All values are NULL when there is no input.
    """
    v = F.col(column)
    kept = values.where(v.isNotNull() & ~F.isnan(v))
    q = kept.agg(F.percentile_approx(column, list(probs), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    pairs = F.transform(ps, lambda p, i: F.struct(p.alias("p"),
                                                  F.element_at("q", i + 1).alias("value")))
    return q.select(F.explode(pairs).alias("r")).select("r.p", "r.value")
