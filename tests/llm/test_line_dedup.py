"""Tests for removing lines that are duplicated across many documents."""

from __future__ import annotations

from skilltide.llm.line_dedup import drop_common_lines
from tests.llm.support import collect_by_id, create_documents_df


def test_respects_min_length_and_min_documents(spark):
    texts = {
        1: "own\n  FOOTÉR\t\nshort\nfootÉr",
        2: "footÉr\nshort\ntwice!\ntwice!",
        3: "short\ntwice!\nfootér",
        4: "FootÉr\r\nfootÉr\n",
        5: None,
    }
    cleaned_df = drop_common_lines(
        create_documents_df(spark, texts), min_length=6, min_documents=3
    )
    assert collect_by_id(cleaned_df, "text", "n_lines", "n_dropped") == {
        1: ("own\nshort", 4, 2),
        2: ("short\ntwice!\ntwice!", 4, 1),
        3: (texts[3], 3, 0),
        4: (texts[4], 3, 0),
        5: ("", 1, 0),
    }


def test_duplicate_rows_count_as_one_document(spark):
    docs_df = create_documents_df(spark, [(1, "footer")] * 3 + [(2, "footer")])
    assert {row.n_dropped for row in drop_common_lines(docs_df, 1, 3).collect()} == {0}


def test_common_line_is_kept_only_in_last_document(spark):
    texts = {n: f"{n}\nthe same footer" for n in range(3000)}
    cleaned_texts = collect_by_id(
        drop_common_lines(create_documents_df(spark, texts), min_length=10), "text"
    )
    assert cleaned_texts == {n: str(n) for n in range(2999)} | {2999: texts[2999]}
