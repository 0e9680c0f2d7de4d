"""PII detection and redaction using patterns and a character-level BiLSTM-CRF.

The network processes the full text in overlapping windows that are decoded independently. Windows
may disagree or cover only part of a span, so each region tagged by any window is decoded again as
one sequence, using each character's scores from the window in which it is most central.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    transform,
    xxhash64,
)

from skilltide.llm.arrays import list_offsets, find_run_starts
from skilltide.llm.bilstm_crf import BiLstmCrf
from skilltide.llm.corpus import Columns, sample_doc_ids, map_chunks, select_texts
from skilltide.llm.pii_patterns import KINDS, Span, is_plausible, pattern_spans

_STRIDE = 256
_MARGIN = 32
_WINDOWS_AT_ONCE = 768
_CONTEXT = 4
_SNIPPET, _BATCH, _EMBEDDING = 80, 48, 6
_OTHER, _PADDING = 128, ord("\n")
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
)

# Number formats for data augmentation, which train the network on variants the patterns miss.
# The formats under None are negative examples: numbers that are not PII.
_NUMBER_FORMATS = {
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
    ),
    "card": ("#### #### #### ####", "####-####-####-####"),
    None: (
        "####-##-##",
        "##.##.####",
        "#,###.##",
        "#.#.##",
        "####",
        "##:##",
        "######",
        "####-####",
    ),
}
_OBFUSCATIONS = {
    "email": (
        ("@", "[at]"),
        ("@", " [at] "),
        ("@", "(at)"),
        ("@", " (at) "),
        (".", "[dot]"),
    ),
    "ip": ((".", "[.]"),),
}


@dataclass(frozen=True)
class PiiTagger:
    """Tags PII with a trained network. Tag 0 is non-PII text; the others map to :data:`KINDS`."""

    network: BiLstmCrf

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_snippets: int = 6000,
        hidden_size: int = 10,
        steps: int = 400,
    ) -> PiiTagger:
        """Train on rows with ``doc_id``, ``text`` and ``spans`` of ``(kind, start, end)``.

        Training uses at most ``max_snippets`` short snippets, sampled by hash. If there are no
        labelled spans, the network tags nothing.
        """
        snippets = (
            _sample_snippets(labelled)
            .orderBy(xxhash64("text"), "text")
            .take(max_snippets)
        )
        positives = [snippet for snippet in snippets if snippet.spans]
        rng = Random(0)
        init_rng = np.random.default_rng(0)
        network = BiLstmCrf.untrained(
            _OTHER + 1, len(KINDS) + 1, _EMBEDDING, hidden_size, init_rng
        )

        def next_batch() -> tuple[np.ndarray, np.ndarray]:
            batch = rng.choices(positives, k=_BATCH * 2 // 3)
            batch += rng.choices(snippets, k=_BATCH // 3)
            symbols, tags = zip(
                *(_make_training_example(snippet, rng) for snippet in batch)
            )
            return np.stack(symbols, axis=1), np.stack(tags, axis=1)

        return cls(network.trained(next_batch, steps) if positives else network)

    @classmethod
    def fit_on_patterns(cls, docs: DataFrame, max_documents: int = 5000) -> PiiTagger:
        """Train on up to ``max_documents`` documents, using pattern matches as weak labels."""
        texts = select_texts(docs)

        def label_chunk(chunk: pa.RecordBatch) -> Columns:
            matches = map(pattern_spans, chunk["text"].to_pylist())
            spans = [[(*span, False) for span in text_spans] for text_spans in matches]
            return {"doc_id": chunk["doc_id"], "text": chunk["text"], "spans": spans}

        sampled = texts.join(sample_doc_ids(max_documents, texts), "doc_id")
        return cls.fit(
            map_chunks(
                sampled, label_chunk, f"doc_id long, text string, {_SPANS_SCHEMA}"
            )
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Detect PII and return ``(doc_id, spans)`` for each row.

        Spans are ``(kind, start, end, learned)``, with offsets in code points. All pattern matches
        are kept. Network predictions are added as ``learned`` if they overlap no pattern match and
        pass validation for their kind. Spans are ordered by kind, then position. Null and empty
        texts have no spans, and duplicate rows get identical results.
        """
        return map_chunks(
            select_texts(docs),
            partial(_detect_pii, self.network),
            f"doc_id long, {_SPANS_SCHEMA}",
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, text)`` with each span replaced by a placeholder such as [EMAIL].

        Overlapping spans are replaced by a single placeholder.
        """
        redact = partial(_redact, self.network)
        return map_chunks(select_texts(docs), redact, "doc_id long, text string")


def _detect_pii(network: BiLstmCrf, chunk: pa.RecordBatch) -> Columns:
    return {
        "doc_id": chunk["doc_id"],
        "spans": _predict_spans(network, chunk["text"].to_pylist()),
    }


def _redact(network: BiLstmCrf, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    return {
        "doc_id": chunk["doc_id"],
        "text": list(map(_mask_spans, texts, _predict_spans(network, texts))),
    }


def _predict_spans(
    network: BiLstmCrf, texts: list[str]
) -> list[list[tuple[str, int, int, bool]]]:
    symbols, offsets = _encode_and_concat(texts)
    pattern_mask = np.zeros(len(symbols), bool)
    spans_by_row = [[(*span, False) for span in pattern_spans(text)] for text in texts]
    for offset, spans in zip(offsets, spans_by_row):
        for _, start, end, _ in spans:
            pattern_mask[offset + start : offset + end] = True
    for kind, start, end in _decode_tagged_regions(
        network, *_score_windows(network, symbols)
    ):
        row = offsets.searchsorted(end - 1, side="right") - 1
        if row >= 0 and not pattern_mask[start:end].any():
            start = max(start - offsets[row], 0)
            end = min(end - offsets[row], len(texts[row]))
            if is_plausible(texts[row], Span(kind, start, end)):
                spans_by_row[row].append((kind, start, end, True))
    return [
        sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        for spans in spans_by_row
    ]


def _score_windows(
    network: BiLstmCrf, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return central emission scores ``(time, tag, window)`` and positions tagged by any window."""
    windows = np.lib.stride_tricks.sliding_window_view(symbols, _STRIDE + 2 * _MARGIN)[
        ::_STRIDE
    ]
    central_scores, tagged_positions = [], []
    for batch in np.array_split(
        np.arange(len(windows)), -(-len(windows) // _WINDOWS_AT_ONCE)
    ):
        emissions = network.emissions(np.ascontiguousarray(windows[batch].T))
        paths = network.decode(emissions)
        timestep, window = np.nonzero(paths[:, 1:].max(axis=1) > paths[:, 0])
        tagged_positions.append(batch[window] * _STRIDE + timestep)
        central_scores.append(emissions[_MARGIN:-_MARGIN])
    return np.concatenate(central_scores, axis=2), np.sort(
        np.concatenate(tagged_positions)
    )


def _decode_tagged_regions(
    network: BiLstmCrf, central_scores: np.ndarray, tagged_positions: np.ndarray
) -> Iterator[Span]:
    """Decode each region around tagged positions as one sequence, even across window boundaries."""
    is_start = np.diff(tagged_positions, prepend=-_STRIDE) > 2 * _CONTEXT
    starts = tagged_positions[is_start] - _CONTEXT
    ends = tagged_positions[np.roll(is_start, -1)] + 1 + _CONTEXT
    size_class = np.frexp(ends - starts)[1]
    padding_scores = np.where(np.arange(central_scores.shape[1]) == 0, 0, -1e3).astype(
        np.float32
    )
    for bits in np.unique(size_class):
        positions = starts[size_class == bits] + np.arange(1 << bits)[:, None]
        window, timestep = np.divmod(positions - _MARGIN, _STRIDE)
        scores = central_scores[
            timestep, :, window.clip(0, central_scores.shape[2] - 1)
        ]
        scores[(positions >= ends[size_class == bits]) | (window < 0)] = padding_scores
        paths = network.decode(np.ascontiguousarray(scores.transpose(0, 2, 1)))
        tags = paths.argmax(axis=1).T.ravel()
        positions = positions.T.ravel()
        run_starts = find_run_starts(tags)
        for run_start, run_end in zip(run_starts, [*run_starts[1:], len(tags)]):
            if tags[run_start]:
                yield Span(
                    KINDS[tags[run_start] - 1],
                    positions[run_start],
                    positions[run_end - 1] + 1,
                )


def _encode_characters(text: str) -> np.ndarray:
    """Encode text as ASCII codes, mapping digits to "0" and non-ASCII characters to ``_OTHER``."""
    codes = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
        .clip(0, _OTHER)
        .astype(np.uint8)
    )
    codes[(codes >= ord("0")) & (codes <= ord("9"))] = ord("0")
    return codes


def _encode_and_concat(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the start offset of each text.

    Padding ensures that no window covers two texts, which keeps their predictions independent.
    """
    padded_lengths = [-(-(len(text) + _MARGIN) // _STRIDE) * _STRIDE for text in texts]
    padded = "".join(
        text.ljust(size, chr(_PADDING)) for text, size in zip(texts, padded_lengths)
    )
    symbols = np.pad(_encode_characters(padded), _MARGIN, constant_values=_PADDING)
    return symbols, list_offsets(padded_lengths)[:-1] + _MARGIN


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    pieces, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            pieces += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:]


def _sample_snippets(labelled: DataFrame) -> DataFrame:
    """Sample up to two snippets per row: one around a span and one around an arbitrary position.

    Each snippet includes the spans that overlap it, with offsets relative to the snippet.
    """

    def sample_index(count: Column) -> Column:
        return pmod(F.hash("doc_id"), greatest(count, lit(1)))

    centres = array(
        get("spans", sample_index(F.size("spans")))["start"],
        sample_index(length("text")),
    )
    with_centre = labelled.filter(col("text").isNotNull()).select(
        "text", "spans", explode(array_compact(centres)).alias("centre")
    )
    start = greatest(col("centre") - _SNIPPET, lit(0))
    relative_spans = transform(
        "spans",
        lambda span: struct(
            span["kind"].alias("kind"),
            *((span[field] - start).alias(field) for field in ("start", "end")),
        ),
    )
    return with_centre.select(
        substr("text", start + 1, lit(2 * _SNIPPET)).alias("text"),
        F.filter(
            relative_spans,
            lambda s: s["kind"].isin(*KINDS)
            & (s["end"] > 0)
            & (s["start"] < 2 * _SNIPPET),
        ).alias("spans"),
    )


def _make_training_example(snippet: Row, rng: Random) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags for a random crop of a snippet, with at most one span augmented."""
    text, tags, centre = (
        snippet.text,
        [0] * len(snippet.text),
        rng.randrange(2 * _SNIPPET),
    )
    for kind, start, end in snippet.spans:
        start, end = max(start, 0), min(end, len(text))
        tags[start:end] = [KINDS.index(kind) + 1] * (end - start)
    if complete_spans := [
        span for span in snippet.spans if 0 <= span.start < span.end <= len(text)
    ]:
        kind, start, end = rng.choice(complete_spans)
        value, kind = _augment_value(text[start:end], kind, rng)
        text = text[:start] + value + text[end:]
        tags[start:end] = [KINDS.index(kind) + 1 if kind else 0] * len(value)
        centre = start + len(value) // 2 + rng.randint(-_SNIPPET // 5, _SNIPPET // 5)
    offset = min(max(centre, 0), len(text))
    symbols = np.pad(_encode_characters(text), _SNIPPET // 2, constant_values=_PADDING)
    margin = [0] * (_SNIPPET // 2)
    return (
        symbols[offset : offset + _SNIPPET],
        np.array(margin + tags + margin)[offset:][:_SNIPPET],
    )


def _augment_value(value: str, kind: str, rng: Random) -> tuple[str, str | None]:
    """Randomly keep the value, reformat it, or replace it with a non-PII number of kind None."""
    choice = rng.random()
    if choice < 0.4:
        return value, kind
    if choice < 0.8 and kind in _OBFUSCATIONS:
        return value.replace(*rng.choice(_OBFUSCATIONS[kind])), kind
    new_kind = kind if choice < 0.8 else None
    return rng.choice(_NUMBER_FORMATS[new_kind]).replace("#", "0"), new_kind
