"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows logarithmically with the longest path. Each step is one min aggregation per node and
one lookup join, so no single task has to hold a high-degree node's neighbours or a giant component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, when

from assaylake.operators.joins import lookup_join
from assaylake.session import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest neighbour, if it has a smaller one."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, parents, ["low"]).select(
        "high",
        coalesce("parent", "low").alias("low"),
        isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its smaller neighbours, to the smallest of them."""
    is_rewired = col("low") != col("parent")
    updated_edges = lookup_join(edges, _min_neighbours(edges), ["high"]).select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("parent").alias("low"),
        (col("moved") | is_rewired).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def assign_connected_components(
    links: DataFrame, node_col: str, link_col: str, component_col: str
) -> DataFrame:
    """Add ``component_col``, the connected component id of each row's ``node_col``.

    Nodes that share a ``link_col`` value, directly or transitively, form a component identified by its smallest
    node. Null values create no edges. ``links`` is read several times, so materialize it first.
    """
    non_null_links = links.where(isnotnull(link_col))
    node_bounds = non_null_links.groupBy(link_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("last")
    )
    shared_links = lookup_join(
        non_null_links, node_bounds.where("low != last"), [link_col], "inner"
    )
    edges = materialize(
        shared_links.select(col(node_col).alias("high"), "low")
        .where("high != low")
        .distinct()
    )
    converged = edges.isEmpty()
    while not converged:
        edges = materialize(_small_star(_large_star(edges)))
        converged = edges.where("moved").isEmpty()
    roots = edges.select(col("high").alias(node_col), col("low").alias(component_col))
    return lookup_join(links, roots, [node_col]).withColumn(
        component_col, coalesce(component_col, node_col)
    )
