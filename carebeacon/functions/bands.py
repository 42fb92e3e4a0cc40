"""Risk bands for a probability-like score.

Three rules are in use and they disagree at the edges:

* ``band_right_closed``  the score writer's rule: (0, .3] low, (.3, .7] medium,
  (.7, 1] high; zero, out-of-range, NaN and NULL get no band.
* ``band_warehouse``     the warehouse SQL function: below .3 low, below .7
  medium, anything else high, including NULL and NaN.
* ``band_scorer``        the scorer's rule: the writer's bands with zero
  counted as low, since a forest can output exactly 0.

Scores compare as 64-bit doubles.  Spark orders NaN above every number, so NaN
is tested explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOW, MED, HIGH = "LOW_RISK", "MED_RISK", "HIGH_RISK"


def _valid(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score)


def band_right_closed(score: Column) -> Column:
    ok = _valid(score)
    return (F.when(ok & (score > 0.0) & (score <= 0.3), F.lit(LOW))
            .when(ok & (score > 0.3) & (score <= 0.7), F.lit(MED))
            .when(ok & (score > 0.7) & (score <= 1.0), F.lit(HIGH)))


def band_warehouse(score: Column) -> Column:
    ok = _valid(score)
    return (F.when(ok & (score < 0.3), F.lit(LOW))
            .when(ok & (score < 0.7), F.lit(MED))
            .otherwise(F.lit(HIGH)))


def band_scorer(score: Column) -> Column:
    ok = _valid(score)
    return (F.when(ok & (score >= 0.0) & (score <= 0.3), F.lit(LOW))
            .when(ok & (score > 0.3) & (score <= 0.7), F.lit(MED))
            .when(ok & (score > 0.7) & (score <= 1.0), F.lit(HIGH)))


def register_warehouse_band_function(spark: SparkSession,
                                     name: str = "fn_categorize_risk_score") -> None:
    """Register the warehouse rule as a temporary SQL function for SQL users."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(risk_score DOUBLE) RETURNS STRING "
        "RETURN CASE WHEN risk_score < 0.3 AND NOT isnan(risk_score) THEN 'LOW_RISK' "
        "WHEN risk_score < 0.7 AND NOT isnan(risk_score) THEN 'MED_RISK' "
        "ELSE 'HIGH_RISK' END")
