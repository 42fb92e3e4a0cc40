"""The homelessness-risk model: feature matrix, scaling, class weights, forest.

The model bundle is one MLlib ``PipelineModel`` of three stages, saved and
loaded as a unit:

1. a ``SQLTransformer`` that turns each feature column into a double (NULL and
   NaN as 0) and z-scores it with the *training* mean and *population*
   standard deviation, a constant column being divided by 1; the statistics
   are literals in its statement, so the scaler travels with the model;
2. a ``VectorAssembler`` whose input order is the feature order;
3. the fitted ``RandomForestClassificationModel``.

Statistics come from one distributed aggregate over the training rows; only
the 2 x 21 numbers and the per-class counts reach the driver.  Training rows
are repartitioned by patient to a fixed count and sorted within partitions, so
the same input, seed and partitioning give the same forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeacon.functions.bands import band_scorer

_Z = "__z"

# Keeping each row's node spares walking every tree from its root at every level; the forest is the same.
FOREST_PARAMS = dict(numTrees=100, maxDepth=10, minInstancesPerNode=10, seed=42, cacheNodeIds=True)


class SingleClassError(ValueError):
    """Training rows hold one label class only, so no classifier can be fitted."""


def clean_feature(c: str) -> Column:
    """A feature as double, with NULL and NaN replaced by 0."""
    v = F.col(c).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def feature_matrix(rows: DataFrame, features: tuple[str, ...], label: str,
                   key: str = "patient_id") -> DataFrame:
    """(key, features array<double> in order, label) with missing values as 0."""
    return rows.select(key, F.array(*[clean_feature(c) for c in features]).alias("features"),
                       F.col(label).cast("int").alias("label"))


@dataclass(frozen=True)
class Scaling:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def divisor(self, i: int) -> float:
        return self.stds[i] if self.stds[i] not in (0.0, None) else 1.0


def fit_scaling(rows: DataFrame, features: tuple[str, ...]) -> Scaling:
    """Training mean and population standard deviation of every cleaned feature.

    A constant feature has its own value as mean and a deviation of exactly 0, which
    rounding in the summed squares would otherwise miss.
    """
    aggs = []
    for i, c in enumerate(features):
        x = clean_feature(c)
        constant = F.min(x) == F.max(x)
        aggs += [F.when(constant, F.min(x)).otherwise(F.avg(x)).alias(f"m{i}"),
                 F.when(constant, 0.0).otherwise(F.stddev_pop(x)).alias(f"s{i}")]
    r = rows.agg(*aggs).first()
    means = tuple(float(r[f"m{i}"] or 0.0) for i in range(len(features)))
    stds = tuple(float(r[f"s{i}"] or 0.0) for i in range(len(features)))
    return Scaling(tuple(features), means, stds)


def scaled_array(s: Scaling) -> Column:
    """features_scaled as an array column, for inspection and tests."""
    return F.array(*[(clean_feature(c) - F.lit(s.means[i])) / F.lit(s.divisor(i))
                     for i, c in enumerate(s.features)])


def scaler_stage(s: Scaling) -> SQLTransformer:
    exprs = [
        f"(coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D) - ({s.means[i]!r}D)) / ({s.divisor(i)!r}D)"
        f" AS `{c}{_Z}`"
        for i, c in enumerate(s.features)
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def class_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """(label, n, weight) with weight = N / (k * n): every class carries N / k.

    The per-class counts are pre-aggregated on the map side; the final window
    runs over one row per class only.
    """
    counts = rows.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select("label", "n", (total / (k * F.col("n"))).cast("double").alias("weight"))


@dataclass
class RiskModel:
    """A fitted pipeline, its ordered feature names and the number of partitions it was
    trained in, without which the same rows give another forest."""
    pipeline: PipelineModel
    partitions: int | None = None

    @property
    def features(self) -> tuple[str, ...]:
        assembler = self.pipeline.stages[1]
        return tuple(c[: -len(_Z)] for c in assembler.getInputCols())

    @property
    def forest(self):
        return self.pipeline.stages[2]

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``probability_1``, the positive-class probability."""
        out = self.pipeline.transform(rows)
        added = [c for c in out.columns if c not in rows.columns]
        return out.withColumn("probability_1", vector_to_array("probability")[1]).drop(*added)

    def score(self, rows: DataFrame, key: str = "patient_id") -> DataFrame:
        """(key, risk_score, risk_category) with the scorer's band rule."""
        p = self.probabilities(rows)
        return p.select(key, F.col("probability_1").alias("risk_score"),
                        band_scorer(F.col("probability_1")).alias("risk_category"))

    def explain(self, rows: DataFrame, n_factors: int = 5, key: str = "patient_id") -> DataFrame:
        """(key, risk_score, risk_category, top_factors, contributions), one row per ``key``.

        A feature contributes what the score loses when the feature alone is set to its training
        mean, which is 0 after scaling.  ``top_factors`` are the features that raise the score
        most, ties in model order.  A key with several rows is explained on one with the highest
        score.  Each row is scored with all its altered copies in one pass; copies hold scaled
        inputs only and stay in the task of their row.
        """
        scaler, assembler, forest = self.pipeline.stages
        inputs = assembler.transform(scaler.transform(rows)).select(key, "features")

        def scored(df: DataFrame) -> DataFrame:
            return forest.transform(df).withColumn("score", vector_to_array("probability")[1])

        best = F.max(F.struct("score", "values"))
        chosen = scored(inputs.withColumn("values", vector_to_array("features"))).groupBy(key).agg(best.alias("best"))
        copies = chosen.select(key, "best.*", F.posexplode("best.values").alias("factor", "value"))
        at_mean = F.transform("values", lambda x, i: F.when(i == F.col("factor"), 0.0).otherwise(x))
        lost = scored(copies.select(key, "factor", F.col("score").alias("risk_score"),
                                    array_to_vector(at_mean).alias("features"))).select(
            key, "factor", "risk_score", (F.col("risk_score") - F.col("score")).alias("loss"))
        factor = F.struct((-F.col("loss")).alias("gain"), "factor", "loss")
        ranked = lost.groupBy(key).agg(F.first("risk_score").alias("risk_score"), F.slice(F.array_sort(
            F.collect_list(F.when(F.col("loss") > 0, factor))), 1, n_factors).alias("factors"))
        names = F.array(*map(F.lit, self.features))
        return ranked.select(
            key, "risk_score", band_scorer(F.col("risk_score")).alias("risk_category"),
            F.transform("factors", lambda f: F.element_at(names, f["factor"] + 1)).alias("top_factors"),
            F.transform("factors", lambda f: f["loss"]).alias("contributions"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """(feature, importance, rank): impurity importance, rank 1 = most important."""
        imp = [float(x) for x in self.forest.featureImportances.toArray()]
        df = spark.createDataFrame(list(zip(self.features, imp)),
                                   "feature string, importance double")
        order = Window.orderBy(F.desc("importance"), F.asc("feature"))
        return df.select("feature", "importance", F.row_number().over(order).alias("rank"))

    def save(self, path: str) -> str:
        """Write the bundle to ``path``, which must not exist yet."""
        self.pipeline.write().save(path)
        SparkSession.active().createDataFrame([(self.partitions,)], "partitions int").write.parquet(f"{path}/training")
        return path

    @classmethod
    def load(cls, path: str) -> "RiskModel":
        pipeline = PipelineModel.load(path)
        return cls(pipeline, SparkSession.active().read.parquet(f"{path}/training").first().partitions)


def prepare_training(rows: DataFrame, partitions: int, key: str = "patient_id") -> DataFrame:
    """Fixed partitioning and in-partition order, so fitting is reproducible."""
    return rows.repartition(partitions, key).sortWithinPartitions(*rows.columns)


#: The least number of partitions; another number gives another forest.
TRAINING_PARTITIONS = 16
#: More rows than this per partition add partitions.
PARTITION_ROWS = 50_000


def fit_risk_model(rows: DataFrame, features: tuple[str, ...], label: str = "label",
                   partitions: int = TRAINING_PARTITIONS, forest_params: dict | None = None,
                   key: str = "patient_id", classifier=None) -> RiskModel:
    """Fit scaler, class weights and forest on ``rows`` (features as columns).

    Another class of ``classifier`` with probabilities can take the forest's place; it gets the
    same scaled inputs and row weights.

    Raises ``SingleClassError`` when the labels hold fewer than two classes.
    The forest depends on how rows are partitioned, so the number of partitions follows from
    ``partitions``, the least, and the number of rows alone: the same input and ``partitions``
    give the same forest on any cluster.
    """
    base = rows.select(key, *features, F.col(label).cast("int").alias("label"))
    weights = class_weights(base).cache()
    try:
        present = weights.select("label", "n").collect()
        if len(present) < 2:
            raise SingleClassError(
                "training labels hold a single class "
                f"({', '.join(f'{r.label}: {r.n} rows' for r in present) or 'no rows'}); "
                "a risk classifier needs both outcomes")
        partitions = max(partitions, -(-sum(r.n for r in present) // PARTITION_ROWS))
        train = prepare_training(
            base.join(F.broadcast(weights.select("label", "weight")), "label"), partitions, key
        ).persist()
        scaling = fit_scaling(train, features)
        params = dict(FOREST_PARAMS)
        params.update(forest_params or {})
        columns = dict(featuresCol="features", labelCol="label", weightCol="weight")
        forest = (RandomForestClassifier(**columns, **params) if classifier is None
                  else classifier(**columns))
        assembler = VectorAssembler(inputCols=[f"{c}{_Z}" for c in features],
                                    outputCol="features", handleInvalid="error")
        pipeline = Pipeline(stages=[scaler_stage(scaling), assembler, forest]).fit(train)
        train.unpersist()
        return RiskModel(pipeline, partitions)
    finally:
        weights.unpersist()
