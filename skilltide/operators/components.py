"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the longest path length, the edge list never grows, and a node with
millions of neighbours is salted across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skilltide.operators.joins import with_group_totals
from skilltide.sources.scratch import materialize


def connected_components_by_key(links: DataFrame) -> DataFrame:
    """Find components in ``(node, link)`` rows, where nodes sharing a ``link`` are connected.

    Returns ``(node, root)`` for each non-root node; the root is the component's smallest node.
    A link shared by n nodes produces n - 1 edges rather than all pairs.
    """
    with_roots = with_group_totals(
        links, "link", spread_by="node", root=(F.min, col("node"))
    )
    return connected_components(
        with_roots.filter("node != root").select("node", "root").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's root. Input edges must have ``node > root``."""
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (hub, other)"
    )
    neighbours = with_group_totals(
        symmetric_edges, "hub", spread_by="other", low=(F.min, col("other"))
    )
    return neighbours.filter("other > hub").selectExpr(
        "other AS node", "least(hub, low) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(
        edges, "node", spread_by="root", low=(F.min, col("root"))
    )
    return neighbours.selectExpr(
        "if(root = low, node, root) AS node", "low AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()
