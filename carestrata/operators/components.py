"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It converges in O(log^2 n) iterations
for a component of n nodes, never increases the edge count, and never builds an adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from carestrata.operators.joins import join_skewed
from carestrata.workspace import materialize


def component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node in its component. Root nodes get no row of their own."""
    edges = (
        links.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while True:
        edges = materialize(edges, "component-edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, root_minima, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_skewed(edges, _min_neighbours(edges), ["node"])
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has degree 1."""
    return (
        edges.select(posexplode(array("node", "root")).alias("end", "vertex"))
        .groupBy("vertex")
        .agg(count("*").alias("degree"), bool_or(col("end") == 0).alias("points"))
        .filter(col("points") & (col("degree") > 1))
        .isEmpty()
    )
