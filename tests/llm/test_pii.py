"""Tests for the PII regexes, BiLSTM-CRF and tagger. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from skilltide.llm import queries
from skilltide.llm.bilstm_crf import BiLstmCrf
from skilltide.llm.pii import PiiTagger
from skilltide.llm.pii_patterns import pattern_spans
from tests.llm.support import collect_by_id, create_documents_df, read_column

FILLER = "the oner and inhati of hetian is that erthe with for onen, the ndha. "


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 15 < len(digits) < 20 and _passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def _random_network() -> BiLstmCrf:
    rng = np.random.default_rng(1)
    template = BiLstmCrf.untrained(symbols=4, tags=3, embedding=2, hidden=3, random=rng)
    return BiLstmCrf(*(rng.normal(0, 0.7, param.shape) for param in template))


def _path_scores(
    network: BiLstmCrf, symbols: np.ndarray
) -> dict[tuple[int, ...], float]:
    emissions = network.emissions(symbols)[:, :, 0]
    return {
        path: emissions[range(len(path)), path].sum()
        + network.transitions[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=len(symbols))
    }


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> PiiTagger:
    return PiiTagger.fit_on_patterns(queries.read_documents(spark, sample_dir))


def test_linear_time_patterns_match_reference_regexes():
    rng = Random(4)
    fragments = [
        *"a_.@+- (é",
        "b.c",
        "1.2",
        ".0255",
        ".256",
        "55",
        "+49 30",
        "4111 1111",
        "1111-1111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert pattern_spans(text) == _reference_spans(text), text


@pytest.mark.parametrize("unit", ["a", "7", "7.", "+7 ", "a@", "7 "])
def test_patterns_handle_long_repetitive_input(unit):
    assert len(pattern_spans(unit * 200_000)) in (0, 50_000)


def test_gradients_match_finite_differences():
    network = _random_network()
    symbols = np.array([[0], [3], [1], [3]])
    path = (0, 2, 2, 1)

    def compute_loss() -> float:
        scores = _path_scores(network, symbols)
        return np.logaddexp.reduce(list(scores.values())) - scores[path]

    for param, gradient in zip(
        network, network.gradients(symbols, np.array(path)[:, None])
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-6


def test_decode_returns_highest_scoring_path():
    network = _random_network()
    symbols = np.array([[2], [0], [3], [1], [1], [2]])
    scores = _path_scores(network, symbols)
    best_path = network.decode(network.emissions(symbols)).argmax(axis=1)[:, 0]
    assert tuple(best_path) == max(scores, key=scores.get)


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "reth.27[at]mail4.example.com"),
        ("ip", "203[.]0[.]113[.]42"),
        ("phone", "(202) 555-0147"),
    ],
)
def test_detects_alternate_formats_across_window_boundaries(spark, tagger, kind, value):
    texts = {
        offset: f"{(FILLER * 9)[: offset - 1]} {value} {FILLER}"
        for offset in range(200, 300, 3)
    }
    assert collect_by_id(tagger.find(create_documents_df(spark, texts)), "spans") == {
        offset: [(kind, offset, offset + len(value), True)] for offset in texts
    }


def test_redaction_masks_pii_and_preserves_other_numbers(spark, tagger):
    non_pii_text = (
        "on 2024-03-18 the 1,250.00 for 4111111111111112 and 300.1.1.1 in 3.11.4"
    )
    texts = {
        1: "\U0001f600 to jo@example.org or +1 (202) 555-0147.",
        2: non_pii_text,
        3: None,
    }
    assert collect_by_id(tagger.redact(create_documents_df(spark, texts)), "text") == {
        1: "\U0001f600 to [EMAIL] or [PHONE].",
        2: non_pii_text,
        3: "",
    }


def test_hash_digits_are_not_tagged_as_phone_numbers(spark, tagger):
    texts = {
        n: f"{FILLER}id={sha256(bytes(n)).hexdigest()[:18]} {FILLER}"
        for n in range(500)
    }
    assert (
        tagger.find(create_documents_df(spark, texts))
        .filter("size(spans) > 0")
        .collect()
        == []
    )


def test_query_keeps_all_regex_spans_and_rarely_adds_others(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "text")
    rows = queries.personal_data(spark, sample_dir).collect()
    docs_with_extra_spans = 0
    for row in rows:
        spans = _reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        kinds = [kind for kind, _, _ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert not spans or set(serialized_spans.split(",")) <= set(
            row.spans.split(",")
        )
        docs_with_extra_spans += row.spans != serialized_spans
    assert len(rows) == len(texts)
    assert docs_with_extra_spans <= 0.005 * len(rows)
