"""Sample weights that prevent heavily duplicated documents from dominating training.

A document's *family* key is its minimum shingle hash (MinHash), shared by its exact duplicates and
most near duplicates. A family is *oversized* if it exceeds a small share of the corpus, so there
can only be a few. Its members are down-weighted to cap their total weight at that share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from skilltide.llm.arrays import list_offsets
from skilltide.llm.corpus import map_chunks
from skilltide.llm.shingles import shingle_sets
from skilltide.sources.scratch import materialize

_MAX_SHARE = 0.005
_MIN_SIZE = 20
_SHINGLE_WORDS = 5


class FamilyWeights(NamedTuple):
    """Oversized family keys and their per-document weights, followed by a default weight of 1."""

    families: pa.Array
    weights: np.ndarray

    def places(self, texts: pa.Array) -> np.ndarray:
        """Return each text's index into ``weights``."""
        if not len(self.families):
            return np.zeros(len(texts), np.int32)
        return (
            pc.index_in(_compute_family_keys(texts), self.families)
            .fill_null(len(self.families))
            .to_numpy()
        )


def compute_document_weights(texts: DataFrame) -> tuple[DataFrame, FamilyWeights]:
    """Return ``(doc_id, weight)`` for every row and an equivalent lookup for use inside tasks."""
    families = map_chunks(
        texts,
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            "family": _compute_family_keys(chunk["text"]),
        },
        "doc_id long, family long",
    )
    families = materialize(families, "families")
    max_family_weight = max(_MIN_SIZE, _MAX_SHARE * families.count())
    family_weights = families.groupBy("family").agg(
        (max_family_weight / count("*")).alias("weight")
    )
    oversized = family_weights.filter("weight < 1").toArrow()
    weight_lookup = broadcast(texts.sparkSession.createDataFrame(oversized))
    doc_weights = (
        families.join(weight_lookup, "family", "left")
        .drop("family")
        .fillna(1.0, ["weight"])
    )
    return doc_weights, FamilyWeights(
        oversized["family"].combine_chunks(), np.append(oversized["weight"], 1.0)
    )


def _compute_family_keys(texts: pa.Array) -> np.ndarray:
    shingles, sizes = shingle_sets(texts, _SHINGLE_WORDS)
    return np.append(shingles.view(np.int64), 0)[list_offsets(sizes)[:-1]] * (sizes > 0)
