"""Line-level deduplication to remove boilerplate shared by many documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from skilltide.llm.corpus import select_texts
from skilltide.llm.skew import skew_aware_join
from skilltide.sources.scratch import materialize, staged


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop boilerplate lines and return ``(doc_id, text, n_lines, n_dropped)`` for each row.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then compared by a
    128-bit hash. A normalized line of at least ``min_length`` code points that appears in at least
    ``min_documents`` documents is kept only in the one with the largest ``doc_id``.

    A null or empty text counts as one empty line. Each document is counted once per line, even if
    it repeats the line or its row is duplicated. Duplicate rows get identical results.
    """
    texts = select_texts(docs)
    drop_positions = _find_positions_to_drop(texts, min_length, min_documents)
    with_lines = texts.join(
        drop_positions.hint("shuffle_hash"), "doc_id", "left"
    ).select("doc_id", "text", "dropped", _split_lines().alias("lines"))
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    reassembled = array_join(
        transform(keep_positions, lambda pos: get("lines", pos)), "\n"
    )
    return with_lines.select(
        "doc_id",
        when(isnull("dropped"), col("text")).otherwise(reassembled).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _find_positions_to_drop(
    texts: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the positions of the lines to drop for each affected document."""
    hashed = (
        texts.select("doc_id", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_length)
        .select(
            "doc_id", "position", unhex(md5(_ascii_lower(col("line")))).alias("key")
        )
    )
    with staged(hashed, "lines") as lines:
        line_stats = lines.groupBy("key").agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        with staged(
            line_stats.filter(col("documents") >= min_documents), "common-lines"
        ) as common_lines:
            duplicates = skew_aware_join(lines, common_lines, "key").filter(
                "doc_id != keeper"
            )
            positions = duplicates.groupBy("doc_id").agg(
                collect_set("position").alias("dropped")
            )
            return materialize(positions, "dropped-lines")


def _split_lines() -> Column:
    return split("text", "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for ASCII text.
    """
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
