"""Test that broadcasting hot keys and shuffling the remaining keys does not change results."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from skilltide.llm.skew import skew_aware_join, with_key_aggregates


def _rows(spark):
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id div 3) AS key")


def test_adds_aggregates_to_every_row_and_keeps_hot_key_distributed(spark):
    aggregated_df = with_key_aggregates(
        _rows(spark), "key", rows=count("*"), least=F.min("id")
    )
    is_correct = (
        "if(key = -1, rows = 10000 AND least = 0, rows = 2 AND least = 3 * key + 1)"
    )
    assert aggregated_df.filter(is_correct).count() == aggregated_df.count() == 30_000
    hot_key_partitions = (
        aggregated_df.withColumn("task", spark_partition_id())
        .filter("key = -1")
        .select("task")
    )
    assert hot_key_partitions.distinct().count() == _rows(spark).rdd.getNumPartitions()


def test_skew_aware_join_matches_inner_join(spark):
    lookup_df = spark.range(-1, 5000, 2).selectExpr("id AS key", "id * 10 AS value")
    actual = skew_aware_join(_rows(spark), lookup_df, "key")
    expected = _rows(spark).join(lookup_df, "key")
    assert sorted(actual.collect()) == sorted(expected.collect())
