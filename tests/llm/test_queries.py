"""Test the built-in queries against their reference SQL, and every operator on edge-case rows."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from skilltide.llm import queries, sql
from skilltide.llm.decontamination import find_contamination
from skilltide.llm.exact_dedup import exact_duplicates
from skilltide.llm.jaccard_join import JaccardJoin
from skilltide.llm.language_id import LanguageFilters
from skilltide.llm.line_dedup import drop_common_lines
from skilltide.llm.packing import token_counts
from skilltide.llm.pii import PiiTagger
from skilltide.llm.substring_dedup import remove_repeated_passages
from skilltide.llm.token_store import TokenStore
from skilltide.llm.toxicity import ToxicityModel
from skilltide.sources.scratch import new_scratch_path
from tests.llm.support import create_documents_df, random_text, read_column

QUERIES_WITH_SQL = (
    "line_dedup",
    "jaccard_join",
    "exact_dedup",
    "substring_dedup",
    "decontamination",
)
OTHER_QUERIES = (
    "personal_data",
    "length_buckets",
    "jaccard_join",
    "token_shards",
    "language_id",
    "toxicity",
)
INTERNAL_COLUMN_NAMES = (
    "key rest lines dropped start length keep_id leader spans n_tokens score _salt"
)


def _stored_tokens(docs):
    store = TokenStore(docs.sparkSession, new_scratch_path(docs.sparkSession, "tokens"))
    store.write(docs, queries.load_default_tokenizer(), end_id=2)
    return store.documents().drop("start")


OPERATORS = {
    "personal_data": lambda docs: PiiTagger.fit_on_patterns(docs).find(docs),
    "token_counts": lambda docs: token_counts(docs, queries.load_default_tokenizer()),
    "line_dedup": lambda docs: drop_common_lines(docs, min_documents=2),
    "jaccard_join": lambda docs: JaccardJoin(docs).components(),
    "token_shards": _stored_tokens,
    "language_id": lambda docs: LanguageFilters.fit(docs).identify(docs),
    "exact_dedup": exact_duplicates,
    "substring_dedup": remove_repeated_passages,
    "toxicity": lambda docs: ToxicityModel.fit(docs, docs.limit(1), 0.1).score(docs),
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", lit(1))
    ),
}


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result = getattr(queries, name)(spark, data_dir)
    expected = connection.sql(sql.statement(name))
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_query_handles_edge_case_rows_and_empty_tables(
    spark, odd_corpus_dir, empty_corpus_dir, name
):
    edge_case_df, empty_df = (
        getattr(queries, name)(spark, path)
        for path in (odd_corpus_dir, empty_corpus_dir)
    )
    rows = edge_case_df.collect()
    assert {row.doc_id for row in rows} == set(
        read_column(odd_corpus_dir, "documents", "text")
    )
    assert all(None not in tuple(row) for row in rows)
    assert (empty_df.dtypes, empty_df.count()) == (edge_case_df.dtypes, 0)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_duplicates_null_ids_and_column_conflicts(spark, name):
    text = random_text("shared", 80)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, None),
        (3, None),
    ]
    duplicate_id_rows = [(4, f"{text} and more"), (4, "short")]
    extra_columns = {
        column: lit("x") for column in [*INTERNAL_COLUMN_NAMES.split(), "lang"]
    }
    result = OPERATORS[name](
        create_documents_df(spark, rows + duplicate_id_rows).withColumns(extra_columns)
    ).collect()
    counts = Counter(row.doc_id for row in result)
    assert counts.pop(4) >= 2
    assert counts == {1: 2, 2: 1, 3: 2}
    assert len({repr(row) for row in result if row.doc_id != 4}) == 3
