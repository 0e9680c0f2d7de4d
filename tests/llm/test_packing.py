"""Tests for optimal bucket boundaries (checked by brute force) and batch plan invariants."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from skilltide.llm.packing import find_optimal_boundaries, pack_by_length, token_counts
from skilltide.llm.queries import load_default_tokenizer
from tests.llm.support import collect_by_id, create_documents_df


def _total_padding(lengths: list[int], boundaries: list[int]) -> int:
    return sum(
        min(boundary for boundary in boundaries if boundary >= length) - length
        for length in lengths
    )


def _min_padding(lengths: list[int], num_buckets: int) -> int:
    *shorter_lengths, max_length = sorted(set(lengths))
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(
        _total_padding(lengths, [*boundaries, max_length]) for boundaries in candidates
    )


@pytest.mark.parametrize("seed", range(25))
def test_boundaries_minimize_padding(seed):
    rng = Random(seed)
    lengths = [rng.randint(1, 14) ** 2 for _ in range(rng.randint(1, 40))]
    num_buckets = rng.randint(1, 5)
    boundaries = find_optimal_boundaries(
        *np.unique(lengths, return_counts=True), num_buckets
    )
    assert len(boundaries) <= num_buckets
    assert _total_padding(lengths, boundaries) == _min_padding(lengths, num_buckets)


def test_packs_each_token_once_within_batch_budget(spark):
    rng = Random(5)
    doc_lengths = {n: 7 if n % 3 == 0 else rng.randint(1, 50) for n in range(900)}
    invalid_rows = [(None, 5), (1000, None), (1001, 0)]
    counts_df = spark.createDataFrame(
        [*doc_lengths.items(), *invalid_rows], "doc_id long, n_tokens long"
    )
    plan = sorted(
        pack_by_length(counts_df, max_length=16, buckets=3, batch_tokens=100).collect()
    )

    token_positions = defaultdict(list)
    batches = defaultdict(list)
    for row in plan:
        token_positions[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert token_positions == {
        n: list(range(num_tokens)) for n, num_tokens in doc_lengths.items()
    }
    assert sum(row.padding for row in plan) == _min_padding(
        [row.n_tokens for row in plan], 3
    )
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        is_last_in_bucket = (batch_id + 1, length) not in batches
        assert (
            len(slots) <= 100 // length
            if is_last_in_bucket
            else len(slots) == 100 // length
        )

    repartitioned_plan_df = pack_by_length(
        counts_df.repartition(5), 16, 3, 100, rows_per_task=2
    )
    assert sorted(repartitioned_plan_df.collect()) == plan


def test_duplicate_rows_get_distinct_slots(spark):
    counts_df = spark.createDataFrame(
        [(1, 4, "x")] * 3, "doc_id long, n_tokens long, bucket string"
    )
    plan = pack_by_length(counts_df, max_length=8, batch_tokens=8).collect()
    assert sorted((row.batch_id, row.slot) for row in plan) == [(0, 0), (0, 1), (1, 0)]


def test_token_counts_include_eos_token(spark):
    docs_df = create_documents_df(spark, {1: "Hello, world 42", 2: "", 3: None})
    assert collect_by_id(
        token_counts(docs_df, load_default_tokenizer()), "n_tokens"
    ) == {1: 6, 2: 1, 3: 1}
