"""Cluster the postings that no rule classifies to identify candidates for new fields."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from skilltide.functions.columns import collection_literal
from skilltide.functions.text import fold, join_tags
from skilltide.learning.features import tokenize_lowercase
from skilltide.operators.enrich import with_clean_description
from skilltide.operators.normalize import POSTING_KEY
from skilltide.operators.ranking import top_per_group
from skilltide.sources.scratch import materialize

UNCLUSTERED_ID = 0

_NUM_FEATURES = 1 << 14
# A title names the occupation, while a description is mostly about the employer.
_PART_WEIGHTS = {"title_words": 1.0, "tag_words": 0.3, "description_words": 0.1}
_MIN_WEIGHT = 0.05
_TOPIC_MERGE_THRESHOLD = 0.9


def cluster_unclassified(
    flagged_df: DataFrame, num_clusters: int = 32, seed: int = 7
) -> DataFrame:
    """Return all postings with ``terms``, assigning ``unclassified`` ones a 1-based ``cluster``.

    k-means runs on all hashed tokens of the title, tags and description. Tokens such as "senior"
    are equally common in classified postings and would only cluster by seniority or language, so
    tokens that are rarer there get higher weights. Only postings with no tokens get cluster 0.
    A cluster's ``cohesion`` is 1 if its postings have the same tokens, and near 0 if unrelated.
    """
    text_columns = col("title"), join_tags(col("tags")), col("description_clean")
    token_columns = (
        tokenize_lowercase(text).alias(part)
        for text, part in zip(text_columns, _PART_WEIGHTS)
    )
    cleaned_df = with_clean_description(flagged_df)
    df = materialize(
        cleaned_df.select(
            *POSTING_KEY, "title", "company", "unclassified", *token_columns
        ),
        "terms",
    )
    df = df.withColumn("terms", array_distinct(concat(*_PART_WEIGHTS)))
    should_cluster = col("unclassified") & (size("terms") > 0)
    unclustered_df = df.filter(~should_cluster).withColumn(
        "cluster", when(df.unclassified, UNCLUSTERED_ID)
    )
    if df.filter(should_cluster).isEmpty():
        return unclustered_df.withColumn("cohesion", lit(None).cast("double"))

    features_df = _vectorize(df).filter(should_cluster)
    # The block solver fails if there are fewer distinct postings than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=15, solver="row").fit(features_df)
    topics = _merge_similar_centers(
        np.array(model.clusterCenters()), np.array(model.summary.clusterSizes)
    )
    topic = get(
        collection_literal(topics, "array<struct<cluster: int, cohesion: double>>"),
        "prediction",
    )
    clustered_df = model.transform(features_df).select(
        *df.columns, inline(array(topic))
    )
    return clustered_df.unionByName(unclustered_df, allowMissingColumns=True)


def describe_clusters(postings_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Summarize each cluster's posting and employer counts, cohesion, and top terms and titles.

    Only terms at least three times as frequent in unclassified as in classified postings are listed.
    """
    postings_df = materialize(postings_df.drop(*_PART_WEIGHTS), "clusters")
    unclassified_df = postings_df.filter("unclassified")

    def count_values_by_cluster(value: Column) -> DataFrame:
        values_df = unclassified_df.select("cluster", value.alias("value")).dropna()
        return values_df.groupBy("cluster", "value").count()

    summary_df = unclassified_df.groupBy("cluster").agg(
        F.count("*").alias("postings"),
        count_distinct(fold(col("company"))).alias("employers"),
        F.max("cohesion").alias("cohesion"),
    )
    counts_by_column = {
        "top_terms": count_values_by_cluster(explode("terms")).join(
            _find_distinctive_terms(postings_df), "value", "left_semi"
        ),
        "top_titles": count_values_by_cluster(fold(col("title"))),
    }
    ranked_values = sort_array(collect_list(struct("position", "value")))["value"]
    for name, counts_df in counts_by_column.items():
        top_values_df = top_per_group(
            counts_df, ["cluster"], [desc("count"), "value"], top_n
        )
        summary_df = summary_df.join(
            top_values_df.groupBy("cluster").agg(ranked_values.alias(name)),
            "cluster",
            "left",
        )
    return summary_df.withColumns(
        {name: coalesce(name, array()) for name in counts_by_column}
    )


def _vectorize(df: DataFrame) -> DataFrame:
    """Add L2-normalized ``features``, weighted by classified IDF minus unclassified IDF."""
    for part in _PART_WEIGHTS:
        hashing_tf = HashingTF(
            numFeatures=_NUM_FEATURES, binary=True, inputCol=part, outputCol=f"_{part}"
        )
        df = hashing_tf.transform(df)
    hashed_columns = [f"_{part}" for part in _PART_WEIGHTS]
    df = VectorAssembler(inputCols=hashed_columns, outputCol="present").transform(df)
    sums_df = df.groupBy("unclassified").agg(
        Summarizer.sum(col("present")), F.count("*")
    )
    doc_freq = np.zeros((2, len(hashed_columns) * _NUM_FEATURES))
    num_docs = np.ones(2)
    for unclassified, feature_sums, count in sums_df.collect():
        doc_freq[int(unclassified)], num_docs[int(unclassified)] = (
            feature_sums.toArray(),
            count,
        )
    classified, unclassified = doc_freq / num_docs[:, None] + 1 / num_docs.sum()
    log_ratio = np.maximum(np.log(unclassified / classified), _MIN_WEIGHT)
    weights = Vectors.dense(
        log_ratio * np.repeat(list(_PART_WEIGHTS.values()), _NUM_FEATURES)
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="weighted"
    )
    return Normalizer(inputCol="weighted", outputCol="features").transform(
        scaler.transform(df)
    )


def _merge_similar_centers(
    centers: np.ndarray, sizes: np.ndarray
) -> list[dict[str, float]]:
    """Merge centers by cosine similarity and return each one's ``cluster`` and ``cohesion``."""
    unit_centers = centers / np.linalg.norm(centers, axis=1, keepdims=True)
    _, topic_ids = np.unique(
        (unit_centers @ unit_centers.T >= _TOPIC_MERGE_THRESHOLD).argmax(1),
        return_inverse=True,
    )
    weights = (topic_ids[:, None] == topic_ids) * np.maximum(sizes[: len(centers)], 1)
    # For unit vectors, the norm of the centroid equals their mean cosine similarity to it.
    cohesion = np.linalg.norm(weights @ centers, axis=1) / weights.sum(axis=1)
    return [
        {"cluster": int(topic_id) + 1, "cohesion": round(score, 6)}
        for topic_id, score in zip(topic_ids, cohesion)
    ]


def _find_distinctive_terms(
    postings_df: DataFrame, min_postings: int = 3, min_ratio: float = 3.0
) -> DataFrame:
    """Return terms (``value``) at least ``min_ratio`` times as frequent in unclassified postings."""
    is_unclassified = col("unclassified")
    count_exprs = count_if(is_unclassified).alias("inside"), count_if(
        ~is_unclassified
    ).alias("outside")
    num_unclassified, num_classified = (
        max(count, 1) for count in postings_df.agg(*count_exprs).first()
    )
    counts_df = (
        postings_df.select(is_unclassified, explode("terms").alias("value"))
        .groupBy("value")
        .agg(*count_exprs)
    )
    is_overrepresented = (
        col("inside") / num_unclassified >= min_ratio * col("outside") / num_classified
    )
    return counts_df.filter(is_overrepresented & (col("inside") >= min_postings))
