"""Classifiers that cross-check the domain and suggest a field for unclassified postings."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    desc,
    isnull,
    least,
    lit,
    when,
)

from skilltide.analytics.reviews import get_latest_verdicts
from skilltide.functions.columns import collection_literal
from skilltide.learning.features import posting_terms
from skilltide.operators.classify import is_unclassified
from skilltide.operators.dedup import FIRST_SEEN_DATE
from skilltide.operators.enrich import with_clean_description
from skilltide.operators.normalize import POSTING_KEY
from skilltide.operators.ranking import top_fraction_conditions
from skilltide.rules import BROAD_FIELD, DOMAIN, NO_FIELD
from skilltide.sources.scratch import materialize

log = logging.getLogger(__name__)

# Terms are hashed to features, and a model has one weight per feature and label. The feature count
# shrinks as the label count grows, which bounds the size of the model sent to the executors.
_MAX_FEATURES = 1 << 15
_MIN_FEATURES = 1 << 8
_MAX_WEIGHTS = 1 << 20


def learn_domains(
    postings_df: DataFrame,
    reviews_df: DataFrame,
    train_fraction: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Train on reviewed postings and predict the domain of every posting, with a ``confidence``.

    The logistic regression is trained on older reviewed postings and tested on newer ones, since
    it will be used on postings newer than its training data. The test accuracy is logged.
    """
    joined_df = postings_df.join(
        _get_taxonomy_verdicts(reviews_df, DOMAIN), list(POSTING_KEY), "left"
    )
    terms = posting_terms().alias("terms")
    terms_df = with_clean_description(joined_df).select(
        *POSTING_KEY, FIRST_SEEN_DATE, "verdict", terms
    )
    df = materialize(terms_df, "terms")

    reviewed_df = df.filter("verdict IS NOT NULL")
    (is_older,) = top_fraction_conditions(
        reviewed_df, (FIRST_SEEN_DATE, *POSTING_KEY), train_fraction
    )
    split = (
        when(isnull("verdict"), "unreviewed").when(is_older, "train").otherwise("test")
    )
    df = df.withColumn("split", split)
    classifier = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=40, tol=1e-4
    )
    predictions_df = _fit_predict(
        classifier, df.filter("split = 'train'"), "verdict", df
    )

    _log_agreement(
        "accuracy on the test postings", predictions_df, col("split") == "test"
    )
    return predictions_df.select(
        *POSTING_KEY, "split", "verdict", "predicted", "confidence"
    )


def suggest_fields(labelled_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Suggest a broad field for each unclassified posting, training on rule-labelled postings.

    Most postings are training data here, so the model is naive Bayes, which needs a single pass.
    Reviews are used only to log how often suggestions agree with manually assigned fields.
    """
    has_field = col(BROAD_FIELD) != NO_FIELD
    eligible_df = labelled_df.filter(has_field | is_unclassified())
    df = materialize(
        eligible_df.select(*POSTING_KEY, BROAD_FIELD, posting_terms().alias("terms")),
        "terms",
    )

    classifier = NaiveBayes(smoothing=0.1)
    predictions_df = _fit_predict(
        classifier, df.filter(has_field), BROAD_FIELD, df.filter(~has_field)
    )
    comparison_df = predictions_df.select(*POSTING_KEY, "predicted", "confidence").join(
        _get_taxonomy_verdicts(reviews_df, BROAD_FIELD), list(POSTING_KEY), "left"
    )
    _log_agreement(
        "agreement with reviewed fields", comparison_df, col("verdict") != NO_FIELD
    )
    return comparison_df.withColumnRenamed("predicted", "suggested")


def _get_taxonomy_verdicts(reviews_df: DataFrame, taxonomy: str) -> DataFrame:
    return get_latest_verdicts(reviews_df).select(
        *POSTING_KEY, col(f"{taxonomy}_verdict").alias("verdict")
    )


def _fit_predict(
    classifier: ProbabilisticClassifier,
    train_df: DataFrame,
    target: str,
    inference_df: DataFrame,
) -> DataFrame:
    """Fit ``target`` on ``terms``, then add ``predicted`` and ``confidence`` to ``inference_df``."""
    max_labels = _MAX_WEIGHTS // _MIN_FEATURES
    label_counts = (
        train_df.groupBy(target)
        .count()
        .orderBy(desc("count"), target)
        .take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"{target} has more than {max_labels} values, so it is no label column"
        )
    if not label_counts:
        return _with_prediction(inference_df, lit(None), lit(None))

    num_features = min(_MAX_FEATURES, _MAX_WEIGHTS // len(label_counts))
    vectorizer = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    if len(label_counts) == 1 or train_df.filter("size(terms) > 0").isEmpty():
        # With a single class or no terms to train on, fall back to the majority class.
        label, count = label_counts[0]
        return _with_prediction(
            inference_df, lit(label), lit(count / sum(n for _, n in label_counts))
        )

    labels = collection_literal([label for label, _ in label_counts], "array<string>")
    # A binary logistic model references the session, and cannot be serialized to executors once the
    # session has observed any metrics. Declare at least three classes, even if one stays empty.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(label_counts), 3)}
    }
    label = (array_position(labels, col(target)) - 1.0).alias(
        "label", metadata=label_metadata
    )
    model = classifier.fit(vectorizer.transform(train_df.select("terms", label)))
    return _with_prediction(
        model.transform(vectorizer.transform(inference_df)),
        labels[col("prediction").cast("int")],
        least(array_max(vector_to_array("probability")), lit(1.0)),
    )


def _with_prediction(df: DataFrame, predicted: Column, confidence: Column) -> DataFrame:
    prediction_columns = {
        "predicted": predicted.cast("string"),
        "confidence": confidence.cast("double"),
    }
    return df.withColumns(prediction_columns)


def _log_agreement(metric_name: str, df: DataFrame, condition: Column) -> None:
    is_match = col("predicted") == col("verdict")
    match_count, total = (
        df.filter(condition).agg(count_if(is_match), F.count("*")).first()
    )
    log.info(
        "%s: %d of %d (%.1f%%)",
        metric_name,
        match_count,
        total,
        100 * match_count / max(total, 1),
    )
