"""Tests that radix-partitioned deduplication matches grouping by the full text."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from skilltide.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import collect_by_id, create_documents_df


def test_handles_texts_that_end_or_differ_at_radix_digit_boundaries(spark):
    rng = Random(1)
    boundary_lengths = [
        length + offset for length in (1, 33, 1057, 33_825) for offset in (-1, 0, 1)
    ]
    suffixes = ["", "y", "é", "è", "\0"]
    texts = [
        "x" * rng.choice(boundary_lengths) + rng.choice(suffixes) for _ in range(300)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    result_df = exact_duplicates(
        create_documents_df(spark, enumerate(texts)), first_digit=1
    )
    assert collect_by_id(result_df, "keep_id", "group_size", "kept") == {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in ids_by_text.values()
        for doc_id in ids
    }


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n b",
        " a b",
        "\na  b",
        "A b",
        "a b",
        None,
        "",
        " ",
        "\x0b\x0c",
    ]
    keep_ids = collect_by_id(
        exact_duplicates(create_documents_df(spark, enumerate(texts))), "keep_id"
    )
    assert [keep_ids[n] for n in range(len(texts))] == [0, 0, 2, 2, 4, 5, 6, 6, 8, 8]


def test_deduplicates_skewed_input(spark):
    texts = [(n, "same " * 30 if n % 3 == 0 else f"text {n}") for n in range(3000)]
    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, texts + texts[:2])
    )
    assert collect_by_id(deduplicated_df, "text") == {
        n: text for n, text in texts if n % 3 or n == 0
    }
