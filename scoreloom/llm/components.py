"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration labels every node with the minimum-hash node within two hops, then merges nodes that
share a label. A star graph contracts in one iteration, and any graph in a logarithmic number. Each
iteration is materialized, which truncates lineage and lets Spark split joins skewed by hub nodes.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.storage import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` of the (``a``, ``b``) edges with its ``component``'s representative."""
    edges_df = materialize(edges_df.select("a", "b"))
    labels_df = None
    endpoint_pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("near"))
        for x in "ab"
        for y in "ab"
    ]
    for iteration in itertools.count():
        if edges_df.isEmpty():
            break
        neighbors_df = edges_df.select(F.inline(F.array(*endpoint_pairs)))
        priority = F.struct(F.xxhash64(F.lit(iteration), "near"), "near")
        min_neighbor = F.min_by("near", priority).alias("component")
        one_hop_df = materialize(neighbors_df.groupBy("node").agg(min_neighbor))
        two_hop_df = materialize(
            rename(neighbors_df, "near", one_hop_df).groupBy("node").agg(min_neighbor)
        )
        labels_df = (
            two_hop_df
            if labels_df is None
            else materialize(rename(labels_df, "component", two_hop_df))
        )
        contracted_df = rename(rename(edges_df, "a", two_hop_df), "b", two_hop_df)
        edges_df = materialize(contracted_df.filter("a != b").distinct())
    return edges_df.toDF("node", "component") if labels_df is None else labels_df


def rename(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their components, leaving isolated nodes unchanged."""
    lookup_df = components_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_component", node_col)).select(
        *df.columns
    )
