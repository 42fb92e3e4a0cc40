"""Connected components of a large graph of binary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeacon.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    Each node keeps the smallest key it has heard of; in every round it learns its
    neighbours' and then looks up what that key itself has heard of, so chains
    shorten by more than half each time.  The component is its smallest node.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(),
                   "edges")
    seen = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        seen = written(seen, "components")
        heard = both.join(seen.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("heard"))
        joined = seen.join(heard, "node").withColumn("near", F.least("component", "heard"))
        beyond = seen.select(F.col("node").alias("near"), F.col("component").alias("beyond"))
        step = written(joined.join(beyond, "near").select(
            "node", F.least("near", "beyond").alias("component"),
            (F.least("near", "beyond") < F.col("component")).alias("moved")), "components")
        if not step.where("moved").limit(1).count():
            return step.select("node", "component")
        seen = step.select("node", "component")
