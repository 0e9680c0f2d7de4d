"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skilltide.llm import jaccard_join, queries, signature_tree
from skilltide.llm.jaccard_join import JaccardJoin
from skilltide.llm.shingles import Parts, shingle_sets
from skilltide.llm.signature_tree import SignatureTree
from tests.llm.support import (
    brute_force_similar_pairs,
    collect_by_id,
    edited,
    create_documents_df,
    find_component_roots,
    random_text,
    read_column,
    shingle_set,
)


def _generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate shuffled near-duplicates across size classes by repeated editing and truncation."""
    rng, texts = Random(seed), []
    for length in (1, 2, 4, 9, 18, 34, 66, 70, 130):
        variants = [random_text((seed, length), length)]
        for _ in range(16):
            words = edited(rng.choice(variants), rng.randint(0, 2), rng).split()
            variants.append(
                " ".join(words[: len(words) - rng.randint(0, length // 12)]) or "x"
            )
        texts += variants
    rng.shuffle(texts)
    return dict(enumerate(texts))


def _tree(texts: list[str], width: int) -> SignatureTree:
    shingles, sizes = shingle_sets(pa.array(texts), width)
    return SignatureTree(np.split(shingles, np.cumsum(sizes)[:-1]))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("width", [1, 3])
def test_similar_sets_share_routing_key_under_any_ranking(width, threshold):
    texts = _generate_near_duplicates(width)
    parts = Parts(
        *shingle_sets(pa.array(texts.values()), width), Fraction(str(threshold))
    )
    keys_by_id = defaultdict(set)
    for doc_id, key in zip(*parts.routing_keys((parts.keys % 5).astype(np.int8))):
        keys_by_id[doc_id].add(key)
    assert all(
        keys_by_id[a] & keys_by_id[b]
        for a, b in brute_force_similar_pairs(texts, width, threshold)
    )


@pytest.mark.parametrize("bits_per_token", [1, 8])
@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_signature_tree_finds_all_similar_pairs(monkeypatch, threshold, bits_per_token):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", bits_per_token)
    texts = _generate_near_duplicates(7)
    tree = _tree(list(texts.values()), 2)
    pairs = tree.similar_pairs(Fraction(str(threshold)), np.array([*texts]))
    assert sorted(tuple(sorted(pair)) for pair in pairs) == sorted(
        brute_force_similar_pairs(texts, 2, threshold)
    )


def test_signature_tree_prunes_boilerplate_matches_without_comparing_sets(monkeypatch):
    monkeypatch.setattr(
        signature_tree, "_is_similar", lambda *_: pytest.fail("compared two sets")
    )
    tree = _tree(
        [f"{random_text('notice', 60)} {random_text(n, 30)}" for n in range(500)], 3
    )
    assert not list(tree.similar_pairs(Fraction(9, 10), np.arange(500)))


@pytest.mark.parametrize(
    "width, threshold, slice_shingles", [(3, 0.9, 400_000), (2, 0.8, 150)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, slice_shingles
):
    monkeypatch.setattr(
        "skilltide.llm.jaccard_join._LINKS_PER_TASK", slice_shingles // 5
    )
    texts = _generate_near_duplicates(11) | {-1: None, -2: "", -3: " \n"}
    edges = brute_force_similar_pairs(texts, width, threshold)
    join = JaccardJoin(
        create_documents_df(spark, texts), width, threshold, slice_shingles
    )
    assert collect_by_id(join.components(), "component_id") == find_component_roots(
        texts, edges
    )
    representatives = collect_by_id(join.membership(), "representative")
    representative_pairs = {
        tuple(sorted({representatives[a], representatives[b]})) for a, b in edges
    }
    assert sorted(map(tuple, join.pairs().collect())) == sorted(
        p for p in representative_pairs if p[1:]
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_text("edge", 11).split()
    words_by_id = {
        5: words[:10],
        6: words[:9],
        7: [*words[1:10], "other"],
        8: ["É"],
        9: ["é"],
    }
    docs_df = create_documents_df(
        spark, {n: " ".join(doc_words) for n, doc_words in words_by_id.items()}
    )
    component_ids = collect_by_id(
        JaccardJoin(docs_df, width=1, threshold=0.9).components(), "component_id"
    )
    assert component_ids == {5: 5, 6: 5, 7: 7, 8: 8, 9: 9}


def test_large_near_duplicate_cluster_excludes_dissimilar_leader(spark):
    base_text = random_text("crowd", 120)
    texts = {0: f"{base_text} {random_text('appendix', 100)}"} | {
        n: f"{base_text} {n}" for n in range(1, 4000)
    }
    component_ids = collect_by_id(
        JaccardJoin(create_documents_df(spark, texts), 3, 0.9).components(),
        "component_id",
    )
    assert component_ids == {n: min(n, 1) for n in texts}


def test_each_set_in_near_duplicate_cluster_is_shuffled_once(
    spark, monkeypatch, capsys
):
    rng = Random(5)
    base_text = random_text("family", 300)
    texts = {n: edited(base_text, 4, rng) for n in range(30)}
    num_shuffled_sets = spark.sparkContext.accumulator(0)
    build_tree = jaccard_join._tree

    def build_tree_spy(tile):
        num_shuffled_sets.add(len(tile))
        return build_tree(tile)

    monkeypatch.setattr(jaccard_join, "_tree", build_tree_spy)
    pairs_df = JaccardJoin(create_documents_df(spark, texts), 5, 0.8).pairs()
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        brute_force_similar_pairs(texts, 5, 0.8)
    )
    assert num_shuffled_sets.value == len(texts)
    pairs_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_overlapping_neighbourhoods_merge_only_within_one_slice(spark):
    neighbourhoods = {
        1: [1, 2, 3, 4],
        2: [2, 5, 6],
        5: [5, 7],
        6: [6, 7],
        10: [10, 11, 12],
        11: [11, 13],
    }
    rows = [
        (leader, doc_id, 0.25)
        for leader, ids in neighbourhoods.items()
        for doc_id in ids
    ]
    members_df = spark.createDataFrame(rows, "leader long, doc_id long, weight double")
    merged = defaultdict(list)
    for row in (
        jaccard_join._merge_neighbourhoods(members_df).orderBy("doc_id").collect()
    ):
        merged[row.leader].append(row.doc_id)
    assert merged == {1: [1, 2, 3, 4], 2: [2, 5, 6], 5: [5, 6, 7], 10: [10, 11, 12, 13]}


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "text")
    roots = find_component_roots(texts, brute_force_similar_pairs(texts, 3, 0.9))
    assert collect_by_id(
        queries.jaccard_join(spark, sample_dir), "n_shingles", "component_id"
    ) == {n: (len(shingle_set(text, 3)), roots[n]) for n, text in texts.items()}
