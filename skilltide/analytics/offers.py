"""Salary and job type analytics.

Each attribute comes from a single job board, in fields that Bronze retains outside the common
schema. A board may populate a field late, so each posting uses its earliest non-null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skilltide.functions.columns import let
from skilltide.functions.json_text import json_array
from skilltide.functions.text import fold
from skilltide.operators.demand import count_skills, mentions, skill_facts
from skilltide.operators.normalize import INGESTION_DATE, INGESTED_AT
from skilltide.operators.ranking import percentile, with_running_count

SALARY_FIELDS = ("salary_min", "salary_max")
JOB_TYPES_FIELD = "job_types"


def first_salary_midpoint() -> Column:
    """Aggregate observations to the exact midpoint of the earliest valid annual salary range.

    The job board sends zeros for a missing salary. Reversed and unparseable ranges are also
    treated as missing.
    """
    low, high = (
        regexp_extract(name, r"\A[0-9]+\z", 0).try_cast("bigint")
        for name in SALARY_FIELDS
    )
    return _earliest_non_null(when((low > 0) & (low <= high), low / 2 + high / 2))


def compute_salary_quartiles_by_skill(postings: DataFrame) -> DataFrame:
    """Compute exact ``salary`` quartiles over the postings that mention each skill."""
    facts = skill_facts(postings, keep=["salary"])
    histogram = facts.groupBy("skill", "salary").agg(count("*").alias("n"))
    return (
        with_running_count(histogram, ["skill"], "salary")
        .groupBy("skill")
        .agg(
            F.sum("n").alias("postings"),
            percentile("salary", 25).alias("lower_quartile"),
            percentile("salary", 50).alias("median_salary"),
            percentile("salary", 75).alias("upper_quartile"),
        )
    )


def first_job_types() -> Column:
    """Aggregate observations to the earliest non-empty array of normalized job types."""
    normalized = transform(json_array(col(JOB_TYPES_FIELD)), fold)
    distinct_types = sort_array(array_distinct(array_compact(normalized)))
    return _earliest_non_null(
        let(distinct_types, lambda types: when(size(types) > 0, types))
    )


def compute_job_type_shares(postings: DataFrame, group_col: str) -> DataFrame:
    """Count postings per group and job type, with their share of the group's postings."""
    types_as_skills = postings.select(
        group_col, coalesce("job_types", array()).alias("skills")
    )
    return mentions(count_skills(types_as_skills, group_col), group_col).selectExpr(
        group_col,
        "skill AS job_type",
        "mention_count AS postings",
        "mention_count / posting_count AS share",
    )


def _earliest_non_null(column: Column) -> Column:
    def with_sort_key(value: Column) -> Column:
        return when(
            value.isNotNull(), struct(INGESTION_DATE, INGESTED_AT, value.alias("value"))
        )

    return F.min(let(column, with_sort_key))["value"]
