"""Connected components of large, skewed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import split_hot_key_join
from reelstats.sources.workspace import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component: node, component.

    ``nodes``: node; ``edges``: a, b (undirected). Each round takes the
    smallest label among a node's neighbours and then that label's own label,
    which halves long chains, so the rounds grow with the logarithm of the
    longest path. Labels only fall, so the loop ends by itself. Joins on a
    node with very many edges and on the label of a giant component are split
    over several tasks. Edges are stored once and labels every round, which
    cuts the lineage; only a count per round reaches the driver.
    """
    links = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(nodes.select("node", F.col("node").alias("component")).distinct(), "labels")
    while True:
        offers = split_hot_key_join(links, labels.withColumnRenamed("node", "a"), "a").select(
            F.col("b").alias("node"), "component"
        )
        lowest = labels.select("node", "component", F.col("component").alias("_old")).unionByName(
            offers.withColumn("_old", F.lit(None).cast(labels.schema["node"].dataType))
        )
        spread = lowest.groupBy("node").agg(F.min("component").alias("component"), F.max("_old").alias("_old"))
        spread = stored(spread, "labels")
        parents = spread.select(F.col("node").alias("component"), F.col("component").alias("_root"))
        jumped = stored(split_hot_key_join(spread, parents, "component", "left").select(
            "node", F.least("component", F.coalesce("_root", "component")).alias("component"), "_old"
        ), "labels")
        if jumped.where(F.col("component") != F.col("_old")).isEmpty():
            return jumped.select("node", "component")
        labels = jumped.select("node", "component")
