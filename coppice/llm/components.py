"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct

from coppice.llm.frames import SizedFrame, lookup_join
from coppice.sources.scratch import materialize

EDGE_BYTES = 32


def find_connected_components(edge_list: DataFrame) -> SizedFrame:
    """Return (node, root) pairs for an edge list of two integer columns; the root is a component's minimum node id.

    Roots themselves get no row. The edge count never increases, the number of iterations is roughly
    logarithmic in component size, and a node's neighbours are never collected into a single task.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    ).where("node != parent")
    while True:
        edges = materialize(edges.distinct())
        n_edges, converged = _check_convergence(edges)
        n_bytes = n_edges * EDGE_BYTES
        if converged:
            return SizedFrame(edges, n_bytes)
        edges = _with_min_parent(edges, "parent", n_bytes).selectExpr(
            "node", "coalesce(least, parent) AS parent"
        )
        edges = _with_min_parent(edges, "node", n_bytes).selectExpr(
            "if(parent = least, node, parent) AS node", "least AS parent"
        )


def _with_min_parent(edges: DataFrame, join_key: str, n_bytes: int) -> DataFrame:
    min_parents = SizedFrame(edges.groupBy("node").agg(F.min("parent")), n_bytes)
    return lookup_join(
        edges, col(join_key), min_parents, "least", spread=struct("node", "parent")
    )


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether the edges form stars: no node has two parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, children)"
    )
    node_stats = endpoints.groupBy("id").agg(
        F.sum("parents").alias("parents"), F.max("children").alias("children")
    )
    n_edges, max_links = node_stats.selectExpr(
        "sum(parents)", "max(parents + children)"
    ).first()
    return n_edges or 0, (max_links or 0) <= 1
