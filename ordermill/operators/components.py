"""Connected components using the alternating large-star/small-star algorithm.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and each iteration roughly halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    when,
)

from ordermill.operators.joins import fits_broadcast, lookup
from ordermill.sources.scratch import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Given an edge list, map each `node` to the `lowest` node in its component. Lowest nodes get no row."""
    src, dst = node_pairs.columns
    oriented_edges = node_pairs.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(oriented_edges.where(col("high") != col("low")).distinct())
    can_broadcast = fits_broadcast(edges)

    def with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        )
        if can_broadcast:
            return edges.join(broadcast(min_neighbours), join_key, "left")
        return lookup(edges, materialize(min_neighbours), [join_key], "left")

    def large_star(edges: DataFrame) -> DataFrame:
        """Connect each node's higher neighbours to the minimum of its neighbourhood."""
        return (
            with_min_neighbour(edges, "low")
            .select("high", coalesce("lowest", "low").alias("low"))
            .distinct()
        )

    def small_star(edges: DataFrame) -> DataFrame:
        """Connect each node and its other lower neighbours to its minimum neighbour."""
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        return (
            with_min_neighbour(edges, "high")
            .select(new_high.alias("high"), col("lowest").alias("low"))
            .distinct()
        )

    while not _is_forest_of_stars(edges):
        large_star_edges = large_star(edges)
        edges = materialize(
            small_star(
                large_star_edges if can_broadcast else materialize(large_star_edges)
            )
        )
    return edges.toDF("node", "lowest")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a lower node has no other edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .where("is_unsettled")
        .isEmpty()
    )
