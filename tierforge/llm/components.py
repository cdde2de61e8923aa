"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.llm.frames import stored, with_group_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    About sqrt(n_nodes) salt values balance the number of buckets against their size for high-degree nodes.
    """
    salt = F.pmod(F.xxhash64("other"), F.lit(isqrt(n_nodes)))
    return with_group_aggregates(
        edges, "node", salt, F.min, least=F.least("node", "other")
    )


def _large_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours_df = _with_min_neighbour(_symmetrize_edges(edges), n_nodes)
    return (
        neighbours_df.filter("other > node")
        .selectExpr("other AS node", "least AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    neighbours_df = _with_min_neighbour(
        edges.withColumnRenamed("parent", "other"), n_nodes
    )
    return neighbours_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS parent"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. The smallest node of a component has no output
    row. Every iteration is checkpointed, and a node's neighbours are never collected in a single task.
    """
    edges = stored(edges.distinct())
    while True:
        # The graph has converged when every component is a star: a node with a parent has no other neighbour.
        nodes = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.expr("count(*) > 1 AND min(other) < node AS unsettled"))
        )
        n_nodes, n_unconverged = nodes.agg(
            F.count("*"), F.count_if("unsettled")
        ).first()
        if not n_unconverged:
            return edges
        edges = stored(_small_star(_large_star(edges, n_nodes), n_nodes))
