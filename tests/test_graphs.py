"""Tests for graph algorithms against reference implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from skilltide.operators.components import connected_components_by_key
from skilltide.queries.employers import employer_skill_centrality


def find_component_roots(links):
    """Map each non-root node to its root, the smallest node in its connected component."""
    roots = {node: node for node, _ in links}
    nodes_by_link = defaultdict(list)
    for node, link in links:
        nodes_by_link[link].append(node)
    while unmerged_groups := [
        group for group in nodes_by_link.values() if len({roots[n] for n in group}) > 1
    ]:
        for group in unmerged_groups:
            roots |= dict.fromkeys(group, min(roots[node] for node in group))
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_match_reference_on_chain_hub_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    links = [
        (node, f"chain {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "hub") for node in range(1_000, 2_000)]
    links += [
        (rng.randrange(3_000, 3_400), f"any {rng.randrange(400)}") for _ in range(500)
    ]

    roots_df = connected_components_by_key(
        spark.createDataFrame(links, "node long, link string")
    )

    assert sorted(roots_df.collect()) == sorted(find_component_roots(links).items())
