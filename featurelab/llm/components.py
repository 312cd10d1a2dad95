"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has columns a and b. Returns (node, label): the smallest node that each node reaches.

    Each round, a node takes the smallest label among its neighbours' and then its label's own
    label, so long chains shrink fast. Only nodes with an edge are returned.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        heard = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("heard"))
        )
        told = stored(
            labels.join(heard, "node").select("node", "label", F.least("label", "heard").alias("next")), "labels-told"
        )
        jump = told.select(F.col("node").alias("next"), F.col("next").alias("further"))
        moved = stored(told.join(jump, "next").select("node", "label", "further"), "labels-moved")
        labels = moved.select("node", F.col("further").alias("label"))
        if moved.where("label != further").isEmpty():
            return labels
