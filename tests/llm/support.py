"""Test corpus builders and pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

Texts = Mapping[int, str | None]


def create_documents_df(
    spark: SparkSession, texts: Texts | Iterable[tuple]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return spark.createDataFrame(
        _to_arrow_table(rows, {"doc_id": pa.int64(), "text": pa.string()})
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the three input tables. Omitted tables are empty; omitted trailing columns are null."""
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def read_column(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def random_text(seed: object, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate reproducible random words, with different text for each seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def brute_force_similar_pairs(
    texts: Texts, width: int, threshold: float
) -> set[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    shingle_sets = sorted(
        (doc_id, shingle_set(text, width)) for doc_id, text in texts.items()
    )
    return {
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2)
        if set_a
        and set_b
        and (threshold - 0.01) * max(len(set_a), len(set_b))
        <= min(len(set_a), len(set_b))
        if (overlap := len(set_a & set_b))
        >= min_similarity * (len(set_a) + len(set_b) - overlap)
    }


def find_component_roots(
    doc_ids: Iterable[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id in doc_ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def remove_repeated_spans(texts: Texts, width: int) -> dict[int, str]:
    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        window
        for words in words_by_id.values()
        for window in sliding_windows(words, width)
    )
    cleaned_texts = {}
    for doc_id, words in words_by_id.items():
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(words, width))
            if counts[window] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        cleaned_texts[doc_id] = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
    return cleaned_texts
