"""Connected components of a graph by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges`` (a, b).

    Each round a node takes the smallest label among its own, its neighbours' and its label's
    label, so labels travel ever farther; rounds end when none changes.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other").distinct())
    labels = checkpointed(both.groupBy("node").agg(F.min("other").alias("least"))
                          .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        moved = checkpointed(labels.join(near, "node").join(far, "component")
                             .select("node", F.least("component", "near", "far").alias("component"),
                                     (F.least("near", "far") < F.col("component")).alias("changed")))
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
