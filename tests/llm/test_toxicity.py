"""Test the positive-unlabelled toxicity model on held-out labels and a synthetic corpus."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np

from skilltide.llm import queries, toxicity
from skilltide.llm.toxicity import ToxicityModel
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    random_text,
    read_column,
    write_tables,
)

# Made-up words used as placeholders for insults.
INSULTS = ("grobnik", "zwurgle", "plonkard", "snivvet")


def _corpus() -> dict[int, str]:
    """Build a corpus in which every tenth document ends with insults."""
    rng = Random(2)
    return {
        n: " ".join(
            [
                random_text(n % 97, 20 + n % 60),
                *rng.choices(INSULTS, k=3 * (n % 10 == 0)),
            ]
        )
        for n in range(1500)
    }


def test_precision_and_recall_on_held_out_labels(spark, large_sample_dir):
    labels = read_column(large_sample_dir, "labels", "toxic")
    predictions = collect_by_id(
        queries.toxicity(spark, large_sample_dir).filter("held_out"), "predicted"
    )
    pairs = [
        (labels[doc_id], prediction)
        for doc_id, prediction in predictions.items()
        if doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    # Some sample texts labelled toxic were overwritten with noise and contain no toxic words.
    assert true_positives >= 0.9 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))


def test_detects_unlabelled_toxic_documents(spark):
    texts = _corpus() | {-1: None, -2: ""}
    docs = create_documents_df(spark, texts)
    model = ToxicityModel.fit(
        docs, docs.filter("doc_id % 30 = 0"), prior=0.1, bag_size=500
    )
    assert set(collect_by_id(model.drop_toxic(docs), "text")) == {
        n for n in texts if n % 10
    }


def test_learns_insult_repeated_in_three_positive_examples(spark):
    insults = {n: INSULTS[n // 10 % 2] for n in range(0, 300, 10)}
    texts = {
        n: " ".join([random_text(n, 40), *[insults.get(n, "")] * 3]) for n in range(300)
    }
    docs = create_documents_df(spark, texts)
    model = ToxicityModel.fit(
        docs, docs.filter("doc_id % 10 = 0 AND doc_id < 60"), prior=0.1
    )
    assert set(collect_by_id(model.drop_toxic(docs), "text")) == set(texts) - set(
        insults
    )


def test_word_repeated_in_one_positive_example_is_not_learned_as_toxic(spark):
    texts = _corpus() | {0: "harmless " * 500 + _corpus()[0], 1: "harmless " * 5}
    docs = create_documents_df(spark, texts)
    model = ToxicityModel.fit(docs, docs.filter("doc_id % 30 = 0"), prior=0.1)
    assert collect_by_id(model.score(docs), "score")[1] < 0.5


def test_toxic_near_duplicates_do_not_inflate_false_positives(
    spark, sample_dir, tmp_path
):
    texts = read_column(sample_dir, "documents", "text")
    labels = read_column(sample_dir, "labels", "toxic")
    toxic_text = next(texts[n] for n in labels if labels[n] and len(texts[n]) > 2000)
    near_duplicate_ids = range(len(texts), len(texts) * 3 // 2)
    data_dir = write_tables(
        tmp_path,
        documents=[
            *texts.items(),
            *((n, f"{toxic_text} {random_text(n, 2)}") for n in near_duplicate_ids),
        ],
        labels=[*labels.items(), *((n, 1) for n in near_duplicate_ids if n % 5 < 2)],
    )

    predictions = collect_by_id(queries.toxicity(spark, data_dir), "predicted")

    assert all(predictions[n] for n in near_duplicate_ids)
    assert sum(predictions[n] for n in labels if not labels[n]) <= 0.02 * len(labels)
    assert sum(predictions[n] for n in labels if labels[n]) >= 0.5 * sum(
        labels.values()
    )


def test_drops_no_documents_without_positive_examples(spark):
    docs = create_documents_df(spark, _corpus())
    assert (
        ToxicityModel.fit(docs, docs.limit(0), prior=0.9).drop_toxic(docs).count()
        == 1500
    )


def test_positive_examples_without_words_produce_no_features(spark):
    docs = create_documents_df(
        spark, {1: None, 2: "", 3: "12 !?", 4: random_text(4, 30)}
    )
    assert ToxicityModel.fit(docs, docs.filter("doc_id < 4"), prior=0.5).cues.size == 0


def test_model_does_not_depend_on_partitioning(spark):
    docs = create_documents_df(spark, _corpus())
    single_partition_model, multi_partition_model = (
        ToxicityModel.fit(docs.repartition(n), docs.filter("doc_id % 30 = 0"), 0.1)
        for n in (1, 13)
    )
    assert single_partition_model.cues.size and np.array_equal(
        single_partition_model.cues, multi_partition_model.cues
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(flip_held_out: bool) -> dict[int, float]:
        is_flipped = {
            n: flip_held_out and crc32(str(n).encode()) % 5 == 0 for n in range(600)
        }
        labels = [(n, int((n % 10 == 0) != flip)) for n, flip in is_flipped.items()]
        data_dir = tmp_path_factory.mktemp("labels")
        write_tables(data_dir, documents=list(_corpus().items()), labels=labels)
        return collect_by_id(queries.toxicity(spark, str(data_dir)), "score")

    assert compute_scores(flip_held_out=True) == compute_scores(flip_held_out=False)


def test_negative_risk_estimate_reverses_gradient():
    def make_vectors(num_with_feature: int, num_docs: int) -> toxicity._SparseVectors:
        sample_weights = np.full(num_docs, 1 / num_docs)
        rows = np.arange(num_with_feature)
        return toxicity._SparseVectors(
            sample_weights,
            rows,
            np.zeros(num_with_feature, int),
            np.ones(num_with_feature),
        )

    confident_weights = np.array([12.0, -9.0])
    normal_gradient = toxicity._risk_gradient(
        confident_weights, make_vectors(5, 5), make_vectors(11, 100), prior=0.1
    )
    overfit_gradient = toxicity._risk_gradient(
        confident_weights, make_vectors(5, 5), make_vectors(1, 100), prior=0.1
    )
    assert normal_gradient[0] < 0 < overfit_gradient[0]
