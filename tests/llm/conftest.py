"""Corpus fixtures shared by the operator tests."""

from __future__ import annotations

import pytest

from tests.llm.support import random_text, write_tables


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic corpus with nulls, blanks, duplicates, very long texts and extreme IDs."""
    footer = "Ünless STATED otherwise, all rights are reserved by us"
    passage = random_text("passage", 60)
    question = random_text("question", 14)
    texts = [
        None,
        "",
        " \t\n",
        "\n\n",
        "one",
        "ONE",
        "a\x00b \U0001f600 x y\x0bz İß",
        "x" * 70_000,
        "x" * 70_000 + "y",
        "la " * 400,
        random_text("long", 12_000),
        random_text("long", 12_000).replace(" ", " \t", 7),
        f"Écrivez à ann.lee@example.com ou au +33 1 23 45 67 89 <|endoftext|> {question.upper()}!",
        *(
            f"{random_text(n, 30)}\n {footer}\r\n{passage if n % 2 else ''}"
            for n in range(8)
        ),
    ]
    doc_ids = [-(1 << 63), (1 << 63) - 1, *range(-3, len(texts))]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n, text, ("en", "fr", None)[n % 3]) for n, text in zip(doc_ids, texts)
        ],
        labels=[(1, 1), (2, None), (3, 0), (11, 1), (999, 1), (None, 1)],
        benchmark=[
            (10, question),
            (9, question),
            (9, question),
            (2, "One!"),
            (3, None),
            (4, "?!"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))
