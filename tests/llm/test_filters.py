"""Tests that document-level filters keep the correct rows and avoid unnecessary shuffles."""

from __future__ import annotations

import numpy as np
import pytest

from skilltide.llm import corpus
from skilltide.llm.decontamination import drop_contaminated
from skilltide.llm.toxicity import ToxicityModel
from tests.llm.support import collect_by_id, create_documents_df, random_text


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _create_benchmark_df(spark, texts: list[str]):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_toxicity_and_contamination_filters_do_not_shuffle(spark):
    docs_df = create_documents_df(spark, {1: "a b", 2: "c", 3: None})
    bias_only_model = ToxicityModel(np.empty(0, int), np.array([-1.0]))

    filtered_df = drop_contaminated(
        bias_only_model.drop_toxic(docs_df), _create_benchmark_df(spark, ["B"])
    )

    assert "Exchange" not in _executed_plan(filtered_df)
    assert collect_by_id(filtered_df, "text") == {2: "c", 3: None}


@pytest.mark.parametrize("max_pattern_bytes", [1500, 1 << 20])
def test_drops_correct_rows_across_chunks_and_automata(spark, max_pattern_bytes):
    items = [random_text(f"item {n}", 12) for n in range(6)]
    filler = "la " * (corpus.CHUNK_BYTES // 7)
    texts = {n: filler + (items[n // 3] if n % 3 == 0 else "") for n in range(18)}

    filtered_df = drop_contaminated(
        create_documents_df(spark, texts).coalesce(1),
        _create_benchmark_df(spark, items),
        max_pattern_bytes=max_pattern_bytes,
    )

    assert set(collect_by_id(filtered_df, "text")) == {n for n in texts if n % 3}


@pytest.mark.parametrize(
    ("bound", "join"), [(0, "ShuffledHashJoin"), (10, "BroadcastHashJoin")]
)
def test_filters_and_deduplicates_above_and_below_broadcast_threshold(
    spark, monkeypatch, bound, join
):
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_IDS", bound)
    rows = [(n, f"text {n}", "own") for n in (1, 2, 2, 3, 4, 4, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, kept string")

    filtered_df = corpus.filter_and_deduplicate(
        docs_df, docs_df.dropna().selectExpr("doc_id", "doc_id < 3 AS kept")
    )

    assert join in _executed_plan(filtered_df)
    assert sorted(map(tuple, filtered_df.collect())) == rows[:2]
