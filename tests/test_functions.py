"""Tests for text normalization, timestamp and date functions."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from skilltide.functions import dates, text
from tests.support.compare import evaluate

JUST_BEFORE_MIDNIGHT = datetime(2025, 3, 9, 23, 59, 59, 999_999, UTC)
# This wall-clock time does not exist in the session time zone: the DST transition skips it.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)

CASES = {
    text.fold: {
        " Acme\N{NO-BREAK SPACE}\t GMBH\n": "acme gmbh",
        "ÖL": "öl",
        "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
        "\N{IDEOGRAPHIC SPACE} ": None,
        "": None,
        None: None,
    },
    text.is_blank: {"\N{NO-BREAK SPACE}\r": True, "": True, None: True, " x ": False},
    text.strip_invisible: {
        "a\u00adb\u200bc\u200cd\u200de": "abcde",
        "a b": "a b",
        None: None,
    },
    text.words: {
        "Rück-fragen m² x_y C++": ["Rück", "fragen", "m²", "x_y", "C"],
        "?": [],
    },
    dates.epoch_to_timestamp: {
        "0": datetime(1970, 1, 1, tzinfo=UTC),
        " +86400 ": datetime(1970, 1, 2, tzinfo=UTC),
        "-62135596800": datetime(1, 1, 1, tzinfo=UTC),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        "0" * 30 + "1": datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC),
        **dict.fromkeys(
            ["-62135596801", "253402300800", "9" * 30, "1.0", "1e3", "١", "", None]
        ),
    },
    dates.utc_day: {
        JUST_BEFORE_MIDNIGHT: date(2025, 3, 9),
        DST_GAP_TIMESTAMP: date(2025, 3, 9),
    },
    dates.iso_seconds: {
        JUST_BEFORE_MIDNIGHT: "2025-03-09T23:59:59Z",
        DST_GAP_TIMESTAMP: "2025-03-09T02:30:00Z",
    },
    dates.minute_stamp: {JUST_BEFORE_MIDNIGHT: "2025-03-09 23:59 UTC"},
    dates.week_start: {
        date(2025, 3, 9): date(2025, 3, 3),
        date(2025, 3, 10): date(2025, 3, 10),
    },
    dates.week_end: {
        date(2025, 3, 9): date(2025, 3, 9),
        date(2025, 3, 10): date(2025, 3, 16),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    cases = CASES[function]

    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_matching_text_skips_nulls_but_keeps_empty_strings(spark):
    rows = [
        ("a", None, ["b", None, "c"]),
        ("a", "", []),
        (None, None, None),
        ("", "x\N{SOFT HYPHEN}y", None),
    ]
    postings_df = spark.createDataFrame(
        rows, "title string, body string, tags array<string>"
    )

    text_col = text.matching_text(
        col("title"), col("body"), text.join_tags(col("tags"))
    )

    assert [row[0] for row in postings_df.select(text_col).collect()] == [
        "a b c",
        "a  ",
        "",
        " xy",
    ]
