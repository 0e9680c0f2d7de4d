"""Tests for strict, lossless JSON parsing. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql.functions import lit

from skilltide.functions.json_text import (
    is_json_object,
    json_array,
    extract_json_fields,
    extract_json_keys,
    extract_json_objects,
    with_json_fields,
)
from tests.support.compare import evaluate
from tests.support.plain import to_bronze_string, parsed
from tests.support.texts import generate_random_texts

JSON_FRAGMENTS = [*'[]{},:"\\\t', ", ", '"a"', '"a":', '"\\n"', "1", "null"]


def check(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_json_array_returns_elements_as_strings(spark):
    check(
        spark,
        json_array,
        {
            '["a", "b,c", ""]': ["a", "b,c", ""],
            ' [ "\\u00fc\\"" , null ] ': ['ü"', None],
            '[1, true, ["x"], {"k": 2}]': ["1", "true", '["x"]', '{"k":2}'],
            "[1.10, -0, 1E5]": ["1.10", "-0", "1E5"],
            "[]": [],
        },
    )


def test_json_array_returns_null_for_malformed_or_non_array_input(spark):
    malformed = [
        '["a"',
        '["a",]',
        "['a']",
        '["a"] x',
        '["a"]["b"]',
        '["a"],["b"]',
        "[NaN]",
        '["\t"]',
    ]
    check(spark, json_array, dict.fromkeys([*malformed, '"a"', "{}", "null", "", None]))


def test_array_parsing_matches_standard_library(spark):
    texts = [
        f"[{inner}]"
        for inner in generate_random_texts(JSON_FRAGMENTS, 4_000, most_pieces=5)
    ]

    values = map(parsed, texts)
    expected = [
        None if value is None else [to_bronze_string(item) for item in value]
        for value in values
    ]
    assert evaluate(spark, json_array, texts) == expected


def test_object_validation_matches_standard_library(spark):
    texts = [
        f'{{"k":{inner}}}'
        for inner in generate_random_texts(JSON_FRAGMENTS, 4_000, most_pieces=5)
    ]
    texts += generate_random_texts([*JSON_FRAGMENTS, "{}"], 2_000, most_pieces=4)

    expected = [isinstance(parsed(text), dict) for text in texts]
    assert evaluate(spark, is_json_object, texts) == expected
    assert (
        evaluate(
            spark, lambda text: extract_json_fields(text, ["k"]).isNotNull(), texts
        )
        == expected
    )
    assert (
        evaluate(spark, lambda text: extract_json_keys(text).isNotNull(), texts)
        == expected
    )


def test_extract_json_fields_preserves_original_representation(spark):
    check(
        spark,
        lambda text: extract_json_fields(text, ["id", "ID", "a.b"]),
        {
            '{"id": 1.50, "ID": "1.50", "a.b": [2.0]}': ["1.50", "1.50", "[2.0]"],
            f'{{"id": {"9" * 60}, "other": "1.0, "}}': ["9" * 60, None, None],
            '{"id": 1, "id": false}': ["false", None, None],
            '{"id": null, "nested": {"ID": 1}}': [None, None, None],
            '[{"id": 1}]': None,
            '{"id": 01}': None,
        },
    )


def test_extract_json_objects_returns_null_for_non_objects(spark):
    check(
        spark,
        lambda text: extract_json_objects(text, "data"),
        {
            '{"data": [{"n": 1.0}, "{\\"n\\": 2}", 3, null, []]}': [
                '{"n":1.0}',
                *[None] * 4,
            ],
            '{"data": []}': [],
            **dict.fromkeys(
                ['{"data": {"n": 1}}', '{"data": "[{}]"}', "{}", '{"data": [{}', None]
            ),
        },
    )


def test_with_json_fields_preserves_other_fields(spark):
    records = [
        "{}",
        '{"n":1.10}',
        '{"tag":"old","n":[1E400,null],"in":{"tag":"ü"},"none":null}',
    ]

    updated_records = evaluate(
        spark, lambda text: with_json_fields(text, {"tag": lit("new")}), records
    )

    for before, after in zip(records, updated_records):
        members = json.loads(after, object_pairs_hook=list)
        assert [name for name, _ in members].count("tag") == 1
        expected = json.loads(before, parse_float=Decimal) | {"tag": "new"}
        assert json.loads(after, parse_float=Decimal) == expected
