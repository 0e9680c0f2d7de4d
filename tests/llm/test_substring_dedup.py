"""Test the FM-index and substring deduplication against brute-force sliding-window counts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from skilltide.llm.fm_index import FMIndex
from skilltide.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    collect_by_id,
    edited,
    create_documents_df,
    random_text,
    sliding_windows,
    remove_repeated_spans,
)


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_agree_with_brute_force_search(seed):
    rng = Random(seed)
    alphabet = range(1, rng.randint(2, 6))
    threshold = rng.randint(1, 5)
    passages = [rng.choices(alphabet, k=rng.randint(1, 16)) for _ in range(8)]
    repeated_flags = [rng.random() < 0.2 for _ in passages]
    corpus = passages + [
        passage for passage, is_repeated in zip(passages, repeated_flags) if is_repeated
    ]

    def max_repeated_prefix_length(suffix: list[int]) -> int:
        sizes = range(threshold, len(suffix) + 1)
        counts = {
            n: sum(sliding_windows(p, n).count(tuple(suffix[:n])) for p in corpus)
            for n in sizes
        }
        return max((n for n in sizes if counts[n] > 1), default=0)

    symbols = np.concatenate(passages)
    lengths = np.array(list(map(len, passages)))
    index = FMIndex(symbols, lengths, np.array(repeated_flags))
    assert index.matching_statistics(symbols, lengths, threshold).tolist() == [
        max_repeated_prefix_length(passage[offset:])
        for passage in passages
        for offset in range(len(passage))
    ]


@pytest.mark.parametrize(
    "window, shard_words", [(35, 500_000), (35, 2000), (3, 500), (12, 900)]
)
def test_deduplication_matches_brute_force_reference(spark, window, shard_words):
    rng = Random(window)
    shared_passages = [
        random_text(n, length) for n, length in enumerate((window - 1, window, 10, 90))
    ]
    texts = {
        n: " ".join(
            (
                random_text((n, 0), n % 40),
                edited(rng.choice(shared_passages), n % 2, rng),
                str(n),
            )
        )
        for n in range(300)
    }
    texts |= {
        -1: "la " * window,
        -2: "lo " * (window + 1),
        -3: " ".join(rng.choices("ab", k=900)),
        -4: f"{random_text('own', 50)}\nbetween\t{random_text('own', 50)}",
    }
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, texts), window, shard_words
    )
    assert collect_by_id(deduplicated_df, "text") == remove_repeated_spans(
        texts, window
    )


def test_spans_locate_removed_words(spark):
    texts = {1: "é  x y\n z kept", 2: "x y z", 3: "X y z"}
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, texts), window=3
    )
    assert collect_by_id(deduplicated_df, "text", "n_words", "n_removed", "spans") == {
        1: ("é kept", 5, 3, [(1, 4, 3, 9)]),
        2: ("", 3, 3, [(0, 3, 0, 5)]),
        3: ("X y z", 3, 0, []),
    }
