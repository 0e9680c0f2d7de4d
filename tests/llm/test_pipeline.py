"""End-to-end pipeline tests on a corpus seeded with one type of bad document per stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skilltide.llm.queries import read_documents
from skilltide.sources.scratch import materialize
from tests.llm.support import random_text, write_tables

QUESTION = random_text("question", 20)
CLEAN_DOCS = {n: random_text(n, 120) for n in range(300)} | {
    300: None,
    301: random_text("long", 5000),
}
# "grobnik" and "zwurgle" are made-up placeholders for insults.
BAD_DOCS_BY_STAGE = {
    "toxicity": {
        n: f"{random_text(n, 60)} grobnik zwurgle grobnik" for n in range(1000, 1040)
    },
    "exact_dedup": {
        2000: CLEAN_DOCS[1],
        2001: CLEAN_DOCS[2].replace(" ", "\n "),
        2002: "",
    },
    "near_dedup": {
        3000: f"{CLEAN_DOCS[3]} with an ending",
        3001: CLEAN_DOCS[4].upper(),
    },
    "decontamination": {4000: f"{random_text('leak', 80)} {QUESTION.title()}?"},
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    documents = [
        row
        for texts in (CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values())
        for row in texts.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[*documents, documents[7], (None, "no id")],
        labels=[
            (doc_id, int(doc_id in BAD_DOCS_BY_STAGE["toxicity"]))
            for doc_id, _ in documents[::2]
        ],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_drops_only_its_target_documents(spark, planted_dir):
    conflicting_columns = {
        name: lit(name) for name in ("score", "kept", "component_id", "n_tokens")
    }
    docs = read_documents(spark, planted_dir).withColumns(conflicting_columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows = set(docs.filter("doc_id IS NOT NULL").collect())
        filtered_df = materialize(stage(spark, docs, planted_dir), "stage")
        assert filtered_df.dtypes == docs.dtypes
        assert set(filtered_df.collect()) == {
            row for row in input_rows if row.doc_id not in BAD_DOCS_BY_STAGE[name]
        }
        docs = filtered_df
    assert docs.count() == len(CLEAN_DOCS)
    assert corpus_pipeline.plan_batches(spark, docs, planted_dir).count() > len(
        CLEAN_DOCS
    )


def test_pipeline_packs_exactly_the_clean_documents(spark, planted_dir):
    plan = corpus_pipeline.run_pipeline(spark, planted_dir)
    assert sorted(row.doc_id for row in plan.filter("piece = 0").collect()) == sorted(
        CLEAN_DOCS
    )


def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, odd_corpus_dir, empty_corpus_dir
):
    assert corpus_pipeline.run_pipeline(spark, odd_corpus_dir).count() > 10
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).count() == 0
