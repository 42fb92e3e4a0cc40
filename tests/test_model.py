"""Model stages: scaling, class weights, fitting, scoring, importances and persistence."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carebeacon.operators import metrics
from carebeacon.operators import model as m
from carebeacon.plans import risk

FEATS = ("x", "y", "noise")


def planted(spark, n=2000, seed=3):
    """Made-up rows where the label follows x (with a little noise); y is constant."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = rnd.random()
        label = int(x > 0.7) if rnd.random() > 0.05 else int(x <= 0.7)
        rows.append((f"p{i:05d}", x if i % 50 else None, 5.0, rnd.random(), label))
    return spark.createDataFrame(rows, "patient_id string, x double, y double, noise double, "
                                       "label int")


def test_scaling_laws(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "patient_id string, u double, v double")
    s = m.fit_scaling(df, ("u", "v"))
    got = [r.z for r in df.select(m.scaled_array(s).alias("z")).orderBy("patient_id").collect()]
    assert got == [[-1.0, 0.0], [1.0, 0.0]]


def test_nan_and_null_are_zero(spark):
    df = spark.createDataFrame([("a", float("nan"), None, 1)], "patient_id string, u double, v int, l int")
    assert m.feature_matrix(df, ("u", "v"), "l").first().features == [0.0, 0.0]


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0,), (1,), (0,), (0,)], "label int")
    w = {r.label: r.weight for r in m.class_weights(df).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_single_class_is_refused(spark):
    df = planted(spark, 100).withColumn("label", F.lit(0))
    with pytest.raises(m.SingleClassError, match="single class"):
        m.fit_risk_model(df, FEATS, "label")


def test_planted_signal_learned_on_held_out_rows(spark):
    rows = risk.holdout_split(planted(spark))
    model = m.fit_risk_model(rows.where(~F.col("held_out")), FEATS, "label",
                             forest_params=dict(numTrees=30))
    scored = model.probabilities(rows.where(F.col("held_out"))).select(
        F.col("probability_1").alias("score"), "label").persist()
    assert scored.count() > 300
    assert metrics.exact_auc(scored) > 0.85
    assert scored.where("score < 0 OR score > 1").count() == 0
    imp = model.importances(spark).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert imp[0].feature == "x" and imp[0].rank == 1
    assert {r.feature for r in imp if r.importance == 0.0} >= {"y"}


def test_saved_model_scores_identically(spark, tmp_path):
    df = planted(spark, 600)
    model = m.fit_risk_model(df, FEATS, "label", forest_params=dict(numTrees=10))
    path = model.save(str(tmp_path / "model"))
    again = m.RiskModel.load(path)
    assert again.features == FEATS
    a = {r.patient_id: r.probability_1 for r in model.probabilities(df).collect()}
    b = {r.patient_id: r.probability_1 for r in again.probabilities(df).collect()}
    assert a == b


def test_training_tasks_grow_with_the_rows(spark, monkeypatch):
    df = planted(spark, 600)
    assert m.fit_risk_model(df, FEATS, "label", forest_params=dict(numTrees=2)).partitions == m.TRAINING_PARTITIONS
    monkeypatch.setattr(m, "PARTITION_ROWS", 25)
    model = m.fit_risk_model(df, FEATS, "label", forest_params=dict(numTrees=2))
    assert model.partitions == 24 and model.forest.getCacheNodeIds()


def test_same_input_same_forest(spark):
    df = planted(spark, 600)
    a = m.fit_risk_model(df, FEATS, "label", forest_params=dict(numTrees=10))
    b = m.fit_risk_model(df.orderBy(F.rand(7)), FEATS, "label", forest_params=dict(numTrees=10))
    pa = sorted(r.probability_1 for r in a.probabilities(df).collect())
    pb = sorted(r.probability_1 for r in b.probabilities(df).collect())
    assert pa == pb
