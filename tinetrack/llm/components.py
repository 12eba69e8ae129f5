"""Distributed connected components, computed without collecting the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.scratch import materialise


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``vertex`` to ``root``, the smallest vertex in its connected component.

    ``edges`` must be a materialised table linking each ``vertex`` to a smaller one, ``root``.
    In each iteration, every vertex takes its smallest neighbour as its parent. The parent edge is
    redirected to the grandparent (pointer jumping), and every other edge to the parents of its
    endpoints. The edge count never grows, and long paths halve in length.
    """
    edges = edges.select("vertex", "root")
    while True:
        vertex_states = materialise(_find_parents(edges), "parents")
        parents = vertex_states.select("vertex", "parent")
        if not vertex_states.where("NOT is_settled").count():
            return parents.toDF("vertex", "root")
        joined_edges = edges.join(parents, "vertex").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("vertex")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("beyond", "root")
        next_edges = joined_edges.where(src != dst).select(
            F.greatest(src, dst), F.least(src, dst)
        )
        edges = materialise(next_edges.toDF("vertex", "root"), "edges")


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each vertex's parent, with ``is_settled`` true if that is its only neighbour."""
    adjacency = edges.selectExpr(
        "stack(2, vertex, root, root, vertex) AS (vertex, neighbour)"
    )
    vertex_states = adjacency.groupBy("vertex").agg(
        F.expr("min(neighbour) AS parent"),
        F.expr("min(neighbour) = max(neighbour) AS is_settled"),
    )
    return vertex_states.where("parent < vertex")
