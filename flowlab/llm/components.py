"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (a, b).

    Each round, a node takes the smallest label among its own, its neighbours' and its label's
    own label, so that long chains shrink fast. Labels are saved after every round; only the
    number of changes reaches the driver. Edges from a node to itself keep single nodes.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
    both = workspace.save(edges.union(edges.select("b", "a")).distinct(), f"{name}-edges")
    labels = workspace.save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                            .select("node", F.least("node", "label").alias("label"), F.lit(True).alias("changed")), f"{name}-0")
    turn = 0
    while not labels.where("changed").isEmpty():
        turn += 1
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        far = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        best = F.least("label", "near", "far")
        labels = workspace.save(labels.join(near, "node").join(far, "label")
                                .select("node", best.alias("label"), (best < F.col("label")).alias("changed")), f"{name}-{turn}")
        workspace.remove(f"{name}-{turn - 1}")
    workspace.remove(f"{name}-edges")
    return labels.select("node", F.col("label").alias("component"))
