"""A toxicity classifier trained with positive-unlabelled (PU) learning.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).
Features are hashed words and word prefixes. Feature selection keeps those significantly more
frequent in confirmed toxic documents than in the corpus (``cues``). The corpus is hash-partitioned
into bags; each task trains a linear classifier on its bag and the confirmed documents, and the
classifiers are averaged. Documents in large duplicate groups are down-weighted throughout; see
:mod:`skilltide.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, pmod, xxhash64

from skilltide.llm.arrays import (
    from_lists,
    mix64,
    list_parent_indices,
    find_run_starts,
    to_lists,
    value_counts,
)
from skilltide.llm.corpus import (
    Columns,
    sample_doc_ids,
    iter_chunks,
    filter_by_text,
    map_chunks,
    map_groups,
    map_partitions,
    select_texts,
)
from skilltide.llm.crowds import FamilyWeights, compute_document_weights
from skilltide.llm.words import LOW_BYTES, Words
from skilltide.sources.scratch import staged

_FEATURE_BITS = 24
_PREFIX_BYTE_LENGTHS = range(4, 9)
_MIN_SUPPORT = 3
_MIN_SIGNIFICANCE = 6.0
_LENGTH_SMOOTHING = 200
_STRONG_CUE_WEIGHT = 4.0
_STEPS, _LEARNING_RATE, _PULL = 120, 0.05, 1e-5
_VECTORS_SCHEMA = "doc_id long, weight double, cues array<int>, values array<float>"


class _SparseVectors(NamedTuple):
    """Document vectors in COO format: document ``row[i]`` has ``value[i]`` for feature ``cue[i]``.

    ``shares`` holds the per-document sample weights used for weighted means.
    """

    shares: np.ndarray
    row: np.ndarray
    cue: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SparseVectors:
        table = table.sort_by("doc_id")
        (row, cue), (_, value) = (
            from_lists(table[name].combine_chunks()) for name in ("cues", "values")
        )
        weights = table["weight"].to_numpy()
        return cls(
            weights / weights.sum(),
            row,
            cue.to_numpy().astype(np.int64),
            value.to_numpy(),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each document's margin. The last weight is the bias."""
        margins = np.bincount(
            self.row, weights[self.cue] * self.value, len(self.shares)
        )
        return 0.5 + 0.5 * np.tanh((margins + weights[-1]) / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean score (sigmoid loss for all-negative labels) and its gradient."""
        scores = self.scores(weights)
        margin_grads = scores * (1 - scores) * self.shares
        gradient = np.bincount(
            self.cue, margin_grads[self.row] * self.value, len(weights) - 1
        )
        return scores @ self.shares, np.append(gradient, margin_grads.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted feature IDs in ``cues`` and their ``weights``, bias last."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float | DataFrame,
        max_confirmed: int = 10_000,
        bag_size: int = 20_000,
    ) -> ToxicityModel:
        """Train on all of ``docs`` as unlabelled data, with ``prior`` as the toxic class prior.

        ``confirmed`` holds the ``doc_id`` of known toxic documents; at most ``max_confirmed`` are
        sampled by hash. If it is empty or no feature is selected, every text scores below 0.5.
        ``prior`` is either a number or ``(doc_id, toxic)`` rows to estimate it from.
        """
        texts = select_texts(docs)
        doc_weights, crowds = compute_document_weights(texts)
        if isinstance(prior, DataFrame):
            toxic_fraction = F.sum(col("weight") * col("toxic").cast("int")) / F.sum(
                "weight"
            )
            prior = (
                doc_weights.join(prior.select("doc_id", "toxic"), "doc_id")
                .agg(toxic_fraction)
                .first()[0]
            )
        prior = min(max(prior or 0, 1e-3), 1 - 1e-3)
        positives = doc_weights.join(confirmed.select("doc_id"), "doc_id", "left_semi")
        sampled_ids = sample_doc_ids(max_confirmed, positives)
        (sampled_weight,) = (
            doc_weights.join(sampled_ids, "doc_id").agg(F.sum("weight")).first()
        )
        n_docs, total_weight = doc_weights.agg(count("*"), F.sum("weight")).first()
        with staged(
            _find_candidate_features(texts.join(sampled_ids, "doc_id"), crowds),
            "candidates",
        ) as candidates:
            counts = _with_corpus_counts(candidates, texts, crowds)
            cues, initial_weights = _select_features(
                counts, sampled_weight / total_weight if sampled_weight else 1.0, prior
            )
        if not len(cues):
            return cls(cues, initial_weights)
        vectors = map_partitions(
            texts, partial(_vectorize, cues=cues, crowds=crowds), _VECTORS_SCHEMA
        )
        with staged(vectors, "cues") as staged_vectors:
            toxic = staged_vectors.join(sampled_ids, "doc_id").dropDuplicates(
                ["doc_id"]
            )
            train = partial(
                _train,
                toxic=_SparseVectors.of(toxic.toArrow()),
                prior=prior,
                start=initial_weights,
            )
            bags = staged_vectors.withColumn(
                "bag", pmod(xxhash64("doc_id"), ceil(n_docs / bag_size))
            )
            bag_weights = map_groups(
                bags.groupBy("bag"), train, "place int, weight double"
            )
            mean_weights = (
                bag_weights.groupBy("place")
                .agg(avg("weight").alias("weight"))
                .toArrow()
            )
        return cls(cues, mean_weights.sort_by("place")["weight"].to_numpy().round(6))

    @classmethod
    def from_labels(
        cls, docs: DataFrame, labels: DataFrame, max_confirmed: int = 10_000
    ) -> ToxicityModel:
        """Train from ``(doc_id, toxic)`` rows. Negative labels only help estimate the prior."""
        binary_labels = labels.select(
            "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
        ).dropna()
        return cls.fit(
            docs, binary_labels.filter("toxic"), binary_labels, max_confirmed
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row; 0.5 or more means toxic.

        The score depends only on the full text. Null or empty text is scored from the bias alone.
        """
        score = partial(_score_batches, cues=self.cues, weights=self.weights)
        return map_partitions(select_texts(docs), score, "doc_id long, score double")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Keep documents that score below 0.5. Preserves all columns and needs no shuffle."""
        return filter_by_text(
            docs, partial(_is_clean, cues=self.cues, weights=self.weights)
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray, weights: np.ndarray
) -> Iterator[Columns]:
    for chunk, vectors in _iter_feature_vectors(batches, cues):
        yield {"doc_id": chunk["doc_id"], "score": vectors.scores(weights)}


def _is_clean(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        vectors.scores(weights) < 0.5
        for _, vectors in _iter_feature_vectors(batches, cues)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and feature ID of each word and prefix, and each text's word count."""

    def is_letter(data: np.ndarray) -> np.ndarray:
        return ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)

    words = Words(pc.utf8_lower(texts), is_letter)
    text_idx = list_parent_indices(words.counts)
    prefixes = words.heads()
    features = [(text_idx, words.hashes())]
    for prefix_len in _PREFIX_BYTE_LENGTHS:
        eligible_idx = np.flatnonzero(prefixes > LOW_BYTES[prefix_len - 1])
        text_idx = text_idx[eligible_idx]
        prefixes = prefixes[eligible_idx]
        features.append((text_idx, mix64(prefixes & LOW_BYTES[prefix_len])))
    text_idx, hashes = map(np.concatenate, zip(*features))
    return text_idx, (hashes >> (64 - _FEATURE_BITS)).view(np.int64), words.counts


def _count_features(chunk: pa.RecordBatch, crowds: FamilyWeights) -> Columns:
    """Compute weighted document (``holders``) and term (``uses``) frequencies, sorted by feature.

    Toxic texts tend to repeat abusive terms, so up to three occurrences count per document. The
    cap prevents a single repetitive text from getting a feature selected.
    """
    text_idx, feature_ids, _ = _extract_features(chunk["text"])
    packed_keys, term_counts = value_counts(feature_ids << 32 | text_idx)
    weights = crowds.weights[crowds.places(chunk["text"])][packed_keys & 0xFFFFFFFF]
    starts = find_run_starts(packed_keys >> 32)
    return {
        "feature": packed_keys[starts] >> 32,
        "holders": np.add.reduceat(weights, starts),
        "uses": np.add.reduceat(weights * np.minimum(term_counts, 3), starts),
    }


def _find_candidate_features(confirmed: DataFrame, crowds: FamilyWeights) -> DataFrame:
    """Return features meeting minimum support in confirmed texts, with their counts as ``hits``."""
    count_features = partial(_count_features, crowds=crowds)
    counts = map_chunks(
        confirmed, count_features, "feature int, holders double, uses double"
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("holders", "uses"))
    )
    return totals.filter(col("holders") >= _MIN_SUPPORT).selectExpr(
        "feature", "uses AS hits"
    )


def _with_corpus_counts(
    candidates: DataFrame, texts: DataFrame, crowds: FamilyWeights
) -> DataFrame:
    """Add corpus-wide counts as ``uses``. Each task emits at most one partial sum per candidate."""
    features = np.sort(candidates.select("feature").toArrow()["feature"].to_numpy())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        padded = np.append(features, 1 << _FEATURE_BITS)
        totals = np.zeros(len(features))
        for chunk in iter_chunks(batches):
            chunk_counts = _count_features(chunk, crowds)
            indices = padded.searchsorted(chunk_counts["feature"])
            is_candidate = padded[indices] == chunk_counts["feature"]
            totals[indices[is_candidate]] += chunk_counts["uses"][is_candidate]
        yield {"feature": features[totals > 0], "uses": totals[totals > 0]}

    partial_sums = map_partitions(texts, count_partition, "feature int, uses double")
    return (
        partial_sums.groupBy("feature")
        .agg(F.sum("uses").alias("uses"))
        .join(candidates, "feature")
    )


def _select_features(
    counts: DataFrame, base_rate: float, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select features and initial weights. ``base_rate`` is the confirmed fraction of the corpus."""
    corpus_count = col("uses")
    toxic_count = col("hits")
    # Poisson log-likelihood ratio of the confirmed count, and the feature's estimated precision.
    llr = toxic_count * F.log(toxic_count / (corpus_count * base_rate)) - (
        toxic_count - corpus_count * base_rate
    )
    precision = least(
        prior * (toxic_count + 1) / (corpus_count * base_rate + 1), lit(1.0)
    )
    selected = counts.filter(
        (llr >= _MIN_SIGNIFICANCE)
        & (prior * toxic_count >= (prior + (1 - prior) / 3) * corpus_count * base_rate)
    )
    weighted = selected.select(
        "feature", (precision * _STRONG_CUE_WEIGHT).alias("weight")
    )
    cues = weighted.toArrow().sort_by("feature")
    return cues["feature"].to_numpy(), np.append(
        cues["weight"].to_numpy(), log(prior / 2)
    )


def _iter_feature_vectors(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, _SparseVectors]]:
    """Yield each chunk with its counts of selected features, after square-root length normalization."""
    is_selected = np.zeros(1 << _FEATURE_BITS, bool)
    is_selected[cues] = True
    for chunk in iter_chunks(batches):
        text_idx, feature_ids, n_words = _extract_features(chunk["text"])
        match_idx = np.flatnonzero(is_selected[feature_ids])
        packed_keys, term_counts = value_counts(
            text_idx[match_idx] << 32 | cues.searchsorted(feature_ids[match_idx])
        )
        values = term_counts / np.sqrt(
            1 + n_words[packed_keys >> 32] / _LENGTH_SMOOTHING
        )
        yield chunk, _SparseVectors(
            np.ones(chunk.num_rows), packed_keys >> 32, packed_keys & 0xFFFFFFFF, values
        )


def _vectorize(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray, crowds: FamilyWeights
) -> Iterator[Columns]:
    for chunk, (_, row, cue, value) in _iter_feature_vectors(batches, cues):
        yield {
            "doc_id": chunk["doc_id"],
            "weight": crowds.weights[crowds.places(chunk["text"])],
            "cues": to_lists(row, chunk.num_rows, cue),
            "values": to_lists(row, chunk.num_rows, value.astype(np.float32)),
        }


def _train(
    bag: pa.Table, toxic: _SparseVectors, prior: float, start: np.ndarray
) -> Columns:
    """Minimize the non-negative risk with Adam."""
    unlabelled = _SparseVectors.of(bag)
    weights = start.copy()
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = _risk_gradient(weights, toxic, unlabelled, prior) + _PULL * (
            weights - start
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        weights -= _LEARNING_RATE * update
    return {"place": np.arange(len(weights)), "weight": weights}


def _risk_gradient(
    weights: np.ndarray, toxic: _SparseVectors, unlabelled: _SparseVectors, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk.

    The negative-class risk is the unlabelled risk minus the prior-weighted toxic contribution.
    An estimate below zero indicates overfitting to the confirmed documents and is corrected by
    gradient ascent.
    """
    toxic_mean, toxic_grad = toxic.mean_score(weights)
    unlabelled_mean, unlabelled_grad = unlabelled.mean_score(weights)
    clean_grad = unlabelled_grad - prior * toxic_grad
    if unlabelled_mean - prior * toxic_mean < 0:
        return -clean_grad
    return clean_grad - prior * toxic_grad
