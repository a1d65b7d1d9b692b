"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.steps import Store
from forecourt.operators.joins import skew_join


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of ``(left, right)`` edges.

    Each component is labeled with its smallest node, which has no output row of its own. Every
    iteration sets each node's parent to its smallest neighbor and rewires each edge to the parents
    of its endpoints. This halves paths and merges trees until all edges point directly to the
    smallest node (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). No task collects a node's adjacency list, and each iteration is
    materialized, so losing an executor costs at most one iteration.
    """
    node = F.greatest("left", "right")
    neighbor = F.least("left", "right")
    edges = store(
        input_edges.filter(node != neighbor)
        .select(node, neighbor)
        .toDF("node", "neighbour")
    )
    while True:
        parents = store(edges.groupBy("node").agg(F.min("neighbour").alias("parent")))
        joined_df = skew_join(edges, parents, ["node"])
        joined_df = skew_join(
            joined_df,
            parents.toDF("neighbour", "beyond"),
            ["neighbour"],
            "left",
            keys_from=edges,
        )
        neighbor_parent = F.coalesce("beyond", "neighbour")
        low = F.least("parent", neighbor_parent)
        high = F.greatest("parent", neighbor_parent)
        rewired_edges = joined_df.select(
            F.explode(F.array("node", high)).alias("node"),
            low.alias("neighbour"),
            (low != F.col("neighbour")).alias("moved"),
        ).filter(F.col("node") != F.col("neighbour"))
        edges = store(
            rewired_edges.groupBy("node", "neighbour").agg(
                F.max("moved").alias("moved")
            )
        )
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "component")
        edges = edges.drop("moved")
