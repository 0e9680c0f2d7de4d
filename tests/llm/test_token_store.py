"""Test encoding, Re-Pair compression and the token store against full-text tokenization."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skilltide.llm import corpus, queries, tokens
from skilltide.llm.grammar import Grammar, pack_bits, unpack_bits
from skilltide.llm.token_store import TokenStore
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    random_text,
    read_column,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def _path(file_name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], file_name)


def _reference_token_ids(
    texts: list[str | None], tokenizer_file: str = WORD_LEVEL
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(_path(tokenizer_file)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED", 500)
    rng = Random(3)
    fragments = [
        *" \n\t.,'!-_0\0 ̸́̌\x1c\x85İΣßé中\U0001f600<=",
        "'s",
        "'LL",
        "J",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += ["a<|endoftext|>b", "<|ENDOFTEXT|>", "z" * 5000]
    batch = pa.record_batch({"text": texts})
    chunks = [batch.slice(offset, 20) for offset in range(0, len(texts), 20)]
    encoded = tokens.Encoder(_path(name).read_text(encoding="utf-8")).encode(chunks)
    actual = [
        doc_tokens.tolist()
        for _, ids, lengths in encoded
        for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert actual == _reference_token_ids(texts, name)


@pytest.mark.parametrize("alphabet", [1, 2, 50, 200_000])
@pytest.mark.parametrize("length", [1, 2, 9, 5000])
def test_grammar_decodes_arbitrary_ranges(alphabet, length):
    rng = np.random.default_rng(length)
    ids = rng.integers(0, alphabet, length).astype(np.uint32)
    grammar = Grammar.of(ids)
    for start, stop in [(0, length), *np.sort(rng.integers(0, length + 1, (20, 2)))]:
        assert np.array_equal(grammar.extract(start, stop), ids[start:stop])
    for values in (ids, grammar.sequence, grammar.expansion_lengths):
        assert np.array_equal(unpack_bits(pack_bits(values)), values)


def test_repeated_text_compresses_into_nested_rules():
    grammar = Grammar.of(np.tile(np.arange(100, 164), 200))
    assert len(grammar.sequence) + grammar.rules.size < 200
    assert grammar.expansion_lengths.max() >= 64


def test_documents_and_ranges_round_trip_across_shards(spark, tmp_path):
    texts = {
        n * 7 % 100 - 20: random_text(n % 30, n) if n else None for n in range(100)
    }
    sorted_doc_ids = sorted(texts)
    expected = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            texts, _reference_token_ids([*texts.values()], BYTE_LEVEL)
        )
    }
    stream = [token for doc_id in sorted_doc_ids for token in expected[doc_id]]
    store = TokenStore(spark, tmp_path / "store")
    store.write(
        create_documents_df(spark, texts),
        str(_path(BYTE_LEVEL)),
        end_id=0,
        shard_tokens=700,
    )
    assert collect_by_id(store.documents(), "ids") == expected
    doc_ranges = collect_by_id(store.documents(between=(-3, 41)), "start", "n_tokens")
    assert {
        doc_id: stream[offset : offset + size]
        for doc_id, (offset, size) in doc_ranges.items()
    } == {doc_id: expected[doc_id] for doc_id in range(-3, 42)}
    chunks = sorted(store.tokens(1234, 5678).collect())
    assert chunks[0].start == 1234
    assert [token for chunk in chunks for token in chunk.ids] == stream[1234:5678]


def test_offsets_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    store = TokenStore(spark, tmp_path / "store")
    store.write(
        create_documents_df(spark, {n: random_text(n, 20) for n in range(40)}),
        str(_path(WORD_LEVEL)),
        2,
    )
    expected = collect_by_id(store.documents(), "start", "ids")
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_IDS", 0)

    shuffled_df = store.documents()

    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_by_id(shuffled_df, "start", "ids") == expected


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
def test_query_returns_offsets_and_checksums(spark, request, data):
    data_dir = request.getfixturevalue(data)
    texts = dict(sorted(read_column(data_dir, "documents", "text").items()))
    expected = {}
    start = 0
    for doc_id, ids in zip(texts, _reference_token_ids(list(texts.values()))):
        expected[doc_id] = (start, len(ids) + 1, crc32(np.array([*ids, 2], "<u4")))
        start += len(ids) + 1
    assert (
        collect_by_id(
            queries.token_shards(spark, data_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
