"""Text feature extraction for models trained on postings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, col, concat, lit, lower, transform

from skilltide.functions.columns import built_once, let
from skilltide.functions.text import matching_text, join_tags, build_bigrams, words


def tokenize_lowercase(*text_columns: Column) -> Column:
    """Split the text columns into lowercase words, skipping nulls. The result is never null."""
    return words(lower(matching_text(*text_columns)))


@built_once
def posting_terms() -> Column:
    """Return the distinct ``title``, ``tags`` and ``description_clean`` words and title bigrams.

    Title and tag terms are prefixed, since "sales" carries more signal there than in a description.
    """

    def add_prefix(terms: Column, prefix: str) -> Column:
        return transform(terms, lambda term: concat(lit(prefix), term))

    title_terms = let(
        tokenize_lowercase(col("title")),
        lambda unigrams: concat(unigrams, build_bigrams(unigrams)),
    )
    return array_distinct(
        concat(
            add_prefix(title_terms, "title:"),
            add_prefix(tokenize_lowercase(join_tags(col("tags"))), "tag:"),
            tokenize_lowercase(col("description_clean")),
        )
    )
