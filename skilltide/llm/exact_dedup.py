"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits the unresolved groups by the next *digit*, a byte
range of the text. A group is resolved once it has one member or its text is exhausted, so
duplicates are compared byte for byte without relying on a hash. The first digit is short because it
distinguishes most documents, whose remaining text is then never shuffled. Later digits grow quickly
to limit the number of passes.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from skilltide.llm.corpus import filter_and_deduplicate, select_texts, with_texts
from skilltide.operators.joins import with_group_totals
from skilltide.sources.scratch import materialize, staged

_PREFIX_GROWTH_FACTOR = 32
_MAX_PREFIX_BYTES = 1 << 20


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = collapse_white_space,
    first_digit: int = 64,
) -> DataFrame:
    """Group exact duplicates and return ``(doc_id, keep_id, group_size, kept)`` for every row.

    Texts are duplicates if they are byte-identical after ``normalize``, and each group keeps its
    smallest ``doc_id``. Null and empty texts form one group. Every copy of a duplicated row counts
    toward ``group_size`` and gets the same result. Aggregation is salted to handle skew, so even a
    very large group is distributed across many tasks.
    """
    text = normalize(col("text")).cast("binary")
    width = first_digit
    prefixes = select_texts(docs).select(
        "doc_id",
        lit(0).cast("long").alias("keep_id"),
        substring(text, 1, width).alias("rest"),
    )
    # The staged passes contain text, so delete them as soon as the narrow result is materialized.
    with ExitStack() as stack:

        def stage(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(staged(df, label))

        passes = [
            stage(_split_groups(stage(prefixes, "text-heads"), width), "radix-pass")
        ]
        unresolved_ids = (
            passes[0].filter("rest IS NOT NULL").select("doc_id", "keep_id").distinct()
        )
        suffixes = with_texts(stage(unresolved_ids, "open-groups"), docs).select(
            "doc_id", "keep_id", substr(text, lit(width + 1)).alias("rest")
        )
        unresolved_df = stage(suffixes, "text-tails")
        while not unresolved_df.isEmpty():
            width = min(width * _PREFIX_GROWTH_FACTOR, _MAX_PREFIX_BYTES)
            passes.append(stage(_split_groups(unresolved_df, width), "radix-pass"))
            unresolved_df = passes[-1].filter("rest IS NOT NULL")
        resolved_df = (
            reduce(DataFrame.unionByName, passes).filter("rest IS NULL").drop("rest")
        )
        return materialize(resolved_df, "equal-texts").withColumn(
            "kept", expr("doc_id = keep_id")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one full row per group of identical texts, also removing rows with duplicate ids."""
    return filter_and_deduplicate(docs, exact_duplicates(docs))


def _split_groups(df: DataFrame, width: int) -> DataFrame:
    """Split each group by the first ``width`` bytes of ``rest``, which is null once resolved."""
    keyed_df = df.select(
        "doc_id",
        struct("keep_id", substring("rest", 1, width).alias("digit")).alias("branch"),
        substr("rest", lit(width + 1)).alias("rest"),
    )
    totals_df = with_group_totals(
        keyed_df,
        "branch",
        spread_by="doc_id",
        keep_id=(F.min, col("doc_id")),
        group_size=(F.sum, lit(1)),
    )
    is_unresolved = (col("group_size") > 1) & (length("branch.digit") == width)
    remaining_text = when(is_unresolved, col("rest")).alias("rest")
    return totals_df.select("doc_id", "keep_id", "group_size", remaining_text)
