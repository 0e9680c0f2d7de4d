"""Tests for language identification on held-out documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from skilltide.llm import queries
from skilltide.llm.language_id import LanguageFilters
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    random_text,
    read_column,
    write_tables,
)


def _create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = read_column(sample_dir, "documents", "lang")
    rows = (
        queries.language_id(spark, sample_dir)
        .filter("held_out AND lang_pred != 'und'")
        .collect()
    )
    assert len(rows) > 200
    assert sum(row.lang_pred == true_labels[row.doc_id] for row in rows) >= 0.97 * len(
        rows
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_supports_multi_byte_language_bitmask(spark):
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 4 * n + offset) for offset in range(4))
        for n in range(19)
    }
    rows = [
        (language, random_text(language, 300, alphabet))
        for language, alphabet in alphabets.items()
    ]
    filters = LanguageFilters.fit(_create_labelled_df(spark, rows))
    docs_df = create_documents_df(
        spark,
        enumerate(random_text("new", 5, alphabet) for alphabet in alphabets.values()),
    )
    assert collect_by_id(filters.identify(docs_df), "lang_pred") == dict(
        enumerate(alphabets)
    )


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark):
    rows = [
        ("wide", random_text(1, 1500, "ghijklmnopqrs")),
        ("narrow", random_text(2, 1500, "abc")),
    ]
    filters = LanguageFilters.fit(_create_labelled_df(spark, rows), slot_bits=14)
    assert filters.false_positive_rates.max() > 0.3
    mostly_unseen_text = (
        f"{random_text(3, 400, 'abc')} {random_text(4, 1200, 'tuvwxyz')}"
    )
    assert collect_by_id(
        filters.identify(create_documents_df(spark, {1: mostly_unseen_text})),
        "lang_pred",
    ) == {1: "narrow"}


def test_handles_texts_without_letters_or_known_ngrams(spark):
    rows = [("b", "bob"), ("b", "bib"), ("a", "anna"), (None, "zoo"), ("c", None)]
    labelled_df = _create_labelled_df(spark, rows)
    docs_df = create_documents_df(
        spark, {1: None, 2: "", 3: "12 + 3 € \U0001f600", 4: "ж", 5: "ANNA!"}
    )
    predictions_df = LanguageFilters.fit(labelled_df).identify(docs_df)
    assert collect_by_id(predictions_df, "lang_pred", F.round("score", 3)) == {
        1: ("und", 0),
        2: ("und", 0),
        3: ("und", 0),
        4: ("b", 0),
        5: ("a", 1),
    }
    untrained_filters = LanguageFilters.fit(labelled_df.limit(0))
    assert set(
        collect_by_id(untrained_filters.identify(docs_df), "lang_pred").values()
    ) == {"und"}


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_row = (5, "xyz xyz", "secret")
    training_row = (1, "abc abc", "known")
    result_df = queries.language_id(
        spark, write_tables(tmp_path, documents=[held_out_row, training_row])
    )
    assert collect_by_id(result_df, "held_out", "lang_pred") == {
        5: (True, "known"),
        1: (False, "known"),
    }
