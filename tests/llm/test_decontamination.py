"""Tests for matching benchmark n-grams and mapping them to offsets in the original text."""

from __future__ import annotations

from skilltide.llm.decontamination import find_contamination
from tests.llm.support import collect_by_id, create_documents_df, random_text


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [
            (10, "What is the café's name?", "Le 7"),
            (9, "is the café", None),
            (None, "anon", ""),
        ],
        "item_id long, question string, answer string",
    )
    texts = {
        1: "\U0001f600 Ça: WHAT  is--the\ncafé… no; what is THE café's? le_7!",
        2: "somewhat is the cafés",
        3: "what is",
        4: "the café anon",
    }
    docs_df = create_documents_df(spark, texts).coalesce(1)
    result_df = find_contamination(
        docs_df, benchmark_df, ("question", "answer"), window=3
    )
    rows = collect_by_id(result_df, "spans", "item_ids", "n_hit")
    actual = {
        n: ([texts[n][s.start : s.end] for s in row[0]], *row[1:])
        for n, row in rows.items()
    }
    assert actual == {
        1: (["WHAT  is--the", "what is THE café's? le_7"], ["10", "9"], 10),
        2: ([], [], 0),
        3: ([], [], 0),
        4: (["anon"], [], 1),
    }


def test_sharding_benchmark_across_automata_gives_same_result(spark):
    words = random_text("quiz", 200).split()
    items = [
        (n, " ".join(words[start : start + 12]))
        for n, start in enumerate((0, 5, 17, 60, 61, 150))
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    docs_df = create_documents_df(
        spark,
        {1: " ".join(words), 2: ", ".join(words[55:80]), 3: random_text("clean", 50)},
    )
    unsharded_rows = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert [row.n_hit for row in unsharded_rows] == [54, 13, 0]
    assert (
        sorted(
            find_contamination(docs_df, benchmark_df, max_pattern_bytes=1500).collect()
        )
        == unsharded_rows
    )
