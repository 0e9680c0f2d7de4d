"""PageRank on the bipartite employer-skill graph.

A random walk alternates between employers and skills, so the employers can be eliminated from the
linear system, leaving one equation per dictionary skill. Spark aggregates the coefficients in one
pass and scores the employers in a second. The result is exact and avoids the roughly one hundred
shuffles that power iteration would need to reach the same precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
)

from skilltide.analytics.employers import with_employer
from skilltide.functions.columns import collection_literal
from skilltide.operators.demand import skill_facts
from skilltide.rules import SkillDictionary
from skilltide.sources.scratch import materialize

_BLOCK_ROWS = 2_048


def compute_employer_skill_pagerank(
    postings: DataFrame, dictionary: SkillDictionary, damping: float = 0.85
) -> DataFrame:
    """Return ``kind, name, degree, score`` for every employer and skill with at least one edge.

    An edge's weight is the number of the employer's postings that mention the skill. Scores sum to 1.
    """
    skill_names = collection_literal(dictionary.names, "array<string>")
    facts = skill_facts(with_employer(postings), keep=["employer"])
    edges = facts.groupBy("employer", "skill").agg(count("*").alias("weight"))
    skill_index_expr = (
        (array_position(skill_names, col("skill")) - 1).cast("int").alias("slot")
    )
    edge_list = collect_list(struct(skill_index_expr, "weight")).alias("edges")
    employers = materialize(edges.groupBy("employer").agg(edge_list), "edges")

    teleport, skill_scores, skill_weights = _solve_pagerank(
        employers, len(dictionary), damping
    )
    scores = collection_literal(skill_scores.tolist(), "array<double>")
    outflow = collection_literal(
        (skill_scores / np.maximum(skill_weights, 1)).tolist(), "array<double>"
    )
    inflow = aggregate(
        "edges", lit(0.0), lambda acc, edge: acc + edge.weight * outflow[edge.slot]
    )
    employer_nodes = employers.select(
        lit("employer").alias("kind"),
        col("employer").alias("name"),
        size("edges").cast("bigint").alias("degree"),
        (teleport + damping * inflow).alias("score"),
    )
    skill_index = col("slot")
    skill_nodes = (
        employers.select(explode("edges.slot").alias("slot"))
        .groupBy("slot")
        .count()
        .select(lit("skill"), skill_names[skill_index], "count", scores[skill_index])
    )
    return employer_nodes.union(skill_nodes)


def _solve_pagerank(
    employers: DataFrame, num_skills: int, damping: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the per-node teleport term, the skill scores, and the total edge weight per skill."""
    coefficients = _compute_coefficients(employers, num_skills)
    two_hop_weights = coefficients[:num_skills]
    employer_inflow = coefficients[num_skills]
    weights = two_hop_weights.sum(axis=0)
    num_nodes = round(employer_inflow.sum()) + np.count_nonzero(weights)
    teleport = (1 - damping) / max(num_nodes, 1)
    system = np.eye(num_skills) - damping**2 * two_hop_weights / np.where(
        weights > 0, weights, 1
    )
    return (
        float(teleport),
        np.linalg.solve(system, teleport * (1 + damping * employer_inflow)),
        weights,
    )


def _compute_coefficients(employers: DataFrame, num_skills: int) -> np.ndarray:
    """Sum the matrix w w' / sum(w), stacked on the row w / sum(w), over employer weight vectors w.

    The result has shape ``(num_skills + 1, num_skills)`` regardless of the number of employers.
    """
    block_rows = _BLOCK_ROWS

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_skills + 1, num_skills))
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                edges = batch["edges"].slice(start, block_rows)
                employer_indices = np.repeat(
                    np.arange(len(edges)), edges.value_lengths()
                )
                weights = np.zeros((len(edges), num_skills))
                weights[employer_indices, edges.flatten().field("slot")] = (
                    edges.flatten().field("weight")
                )
                transition_probs = weights / weights.sum(axis=1, keepdims=True)
                sums += np.vstack(
                    [transition_probs.T @ weights, transition_probs.sum(axis=0)]
                )
        row, column = np.nonzero(sums)
        yield pa.record_batch(
            {"row": row, "column": column, "value": sums[row, column]}
        )

    entry_schema = "row long, column long, value double"
    partial_sums = employers.select("edges").mapInArrow(
        compute_partial_sums, entry_schema
    )
    totals = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((num_skills + 1, num_skills))
    sums[totals["row"].to_numpy(), totals["column"].to_numpy()] = totals[
        "value"
    ].to_numpy()
    return sums
