"""Tests for HTML tag stripping and entity decoding."""

from __future__ import annotations

import html
import re
from html.entities import html5

from skilltide.functions.markup import decode_entities, strip_html
from tests.support.compare import evaluate
from tests.support.texts import generate_random_texts

CLEANING_CASES = {
    "<p>Hello</p>": "Hello",
    "C&#x26;A": "C&A",
    "&lt;b&gt;x": "<b>x",
    "&amp;lt;": "&lt;",
    "x&nbsp;": "x\N{NO-BREAK SPACE}",
    "Py&shy;thon": "Py\N{SOFT HYPHEN}thon",
    "machine <b>learning</b>": "machine  learning",
    "<script>go()</script>": "go()",
    "a<>b<br>c": "a<>b c",
    "<a\nhref='x'>\tlink\n</a>": "\tlink\n",
    "costs $1 \\ <br> 1 < 2 ": "costs $1 \\   1 < 2",
    "&copy2025 &#150; &unknown; AT&T": "©2025 – &unknown; AT&T",
    "": "",
    None: None,
}


def test_tags_are_removed_before_entities_are_decoded(spark):
    results = evaluate(
        spark, lambda text: decode_entities(strip_html(text)), list(CLEANING_CASES)
    )

    assert dict(zip(CLEANING_CASES, results)) == CLEANING_CASES


def test_strip_html_matches_reference_regex(spark):
    texts = generate_random_texts(
        ["<", ">", "<>", "<p>", " ", "\n", "a", "$1", "😀"], 3_000
    )

    expected = [re.sub("<[^>]+>", " ", text).strip(" ") for text in texts]
    assert evaluate(spark, strip_html, texts) == expected


def test_strip_html_preserves_long_run_of_unclosed_tags(spark):
    assert evaluate(spark, strip_html, ["<p>" + "< " * 500_000 + "x"]) == [
        "< " * 500_000 + "x"
    ]


def test_every_named_entity_is_decoded(spark):
    texts = [f"a&{name}b" for name in html5]

    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_numeric_references_are_decoded_across_code_point_ranges(spark):
    boundaries = (
        0xD7FF,
        0xDFFF,
        0xFDCF,
        0xFDEF,
        0xFEFF,
        0xFFFD,
        0x1F600,
        0x1FFFD,
        0x10FFFD,
        10**30,
    )
    code_points = [
        *range(300),
        *(boundary + offset for boundary in boundaries for offset in range(4)),
    ]
    templates = ("&#{};", "&#000000000{}z", "&#x{:x};", "&#X{:X} ")
    texts = [
        template.format(code_point)
        for code_point in code_points
        for template in templates
    ]

    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_references_to_control_codes_and_noncharacters_are_deleted(spark):
    deleted = [
        *range(1, 9),
        11,
        *range(14, 32),
        127,
        0xFDD0,
        0xFDEF,
        0xFFFE,
        0xFFFF,
        0x10FFFF,
    ]
    replacements = {
        0: "\ufffd",
        9: "\t",
        10: "\n",
        12: "\f",
        13: "\r",
        128: "€",
        129: "\x81",
        150: "–",
    }
    expected = dict.fromkeys(deleted, "") | replacements

    assert evaluate(
        spark, decode_entities, [f"a&#{code_point};b" for code_point in expected]
    ) == [f"a{character}b" for character in expected.values()]


def test_decode_entities_matches_stdlib_on_malformed_entities(spark):
    fragments = [
        "&",
        "&",
        "&#",
        "x",
        "38",
        "0",
        ";",
        "amp",
        "not",
        "in",
        "lt",
        " ",
        "=",
        "ü",
        "\n",
    ]
    texts = generate_random_texts(fragments, 5_000)

    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]
