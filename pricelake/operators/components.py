"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, paths of any length converge in roughly O(log n) iterations, and high-degree nodes are
handled with an aggregate and a join rather than an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pricelake.operators.joins import lookup
from pricelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's smallest node.

    Roots and isolated nodes are omitted.
    """
    oriented = materialize(_orient_edges(edges))
    while not _is_star_forest(oriented):
        oriented = materialize(_small_star(_large_star(oriented)))
    return oriented.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping duplicates and self-loops."""
    node_cols = edges.columns
    directed = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    return directed.filter(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, parents, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    source = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _min_neighbours(edges), "high")
    return _orient_edges(joined.select(source.alias("moved"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has a total degree of one."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()
