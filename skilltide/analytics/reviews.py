"""Sample postings for manual review and evaluate the rules against the reviewers' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    max_by,
    sha2,
    struct,
    try_divide,
    when,
)

from skilltide.operators.demand import LABEL_KEY
from skilltide.operators.normalize import POSTING_KEY
from skilltide.operators.ranking import top_per_group
from skilltide.rules import DOMAIN, TAXONOMIES
from skilltide.sources.scratch import materialize


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed posting's latest non-null labels as ``<taxonomy>_verdict`` columns."""
    recency = struct("reviewed_at", "review_id")
    latest_labels = (
        max_by(name, when(isnotnull(name), recency)).alias(f"{name}_verdict")
        for name in TAXONOMIES
    )
    return reviews.groupBy("job_id", "source").agg(*latest_labels)


def sample_for_review(postings: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Draw a sample stratified by feed and domain, hashing the posting key for reproducibility."""
    stratum_cols = ["source", DOMAIN]
    candidates = materialize(
        postings.select(*POSTING_KEY, DOMAIN, "title"), "candidates"
    )
    key_hash = sha2(concat_ws(":", *POSTING_KEY), 256)
    sample = top_per_group(candidates, stratum_cols, [key_hash], per_stratum)
    stratum_sizes = candidates.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    sample_with_sizes = sample.join(broadcast(stratum_sizes), stratum_cols)
    return sample_with_sizes.select(*sample.columns, "stratum_size")


def compute_label_metrics(reviewed: DataFrame) -> DataFrame:
    """Compute precision and recall per label.

    Expects labelled postings joined to the output of :func:`get_latest_verdicts`.
    """
    stack_args = ", ".join(f"'{name}', {name}, {name}_verdict" for name in TAXONOMIES)
    label_pairs = reviewed.selectExpr(
        f"stack({len(TAXONOMIES)}, {stack_args}) AS (taxonomy, ruled, verdict)"
    )
    unpivoted = label_pairs.filter("verdict IS NOT NULL").selectExpr(
        "taxonomy",
        "ruled = verdict AS agrees",
        "stack(2, verdict, true, ruled, false) AS (label, by_hand)",
    )
    is_manual = col("by_hand")
    counts = unpivoted.groupBy(*LABEL_KEY).agg(
        count_if(is_manual).alias("reviewed"),
        count_if(~is_manual).alias("predicted"),
        count_if(is_manual & col("agrees")).alias("agreed"),
    )
    return counts.withColumns(
        {
            "precision": try_divide("agreed", "predicted"),
            "recall": try_divide("agreed", "reviewed"),
        }
    )
