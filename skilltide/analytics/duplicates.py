"""Detect duplicate postings of a vacancy: cross-feed matches, reposts and transitive matches.

Millions of postings may share an employer and a title, so pairwise self-joins are avoided. Postings
are aggregated to one row per job key, day and salt, matches are found with a window over those rows,
and the results are joined back to the postings. Salting spreads a hot (job, day) key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_date,
    when,
)

from skilltide.feeds import ARBEITNOW, REMOTEOK, Feed
from skilltide.functions.text import fold, is_blank
from skilltide.operators.components import connected_components_by_key
from skilltide.operators.dedup import FIRST_SEEN_DATE, LAST_SEEN_DATE
from skilltide.operators.demand import skill_facts
from skilltide.operators.joins import SALT_COLUMN, with_group_totals, with_salt
from skilltide.operators.normalize import POSTING_KEY
from skilltide.sources.scratch import materialize


def find_cross_feed_matches(
    postings: DataFrame,
    feed: Feed = REMOTEOK,
    other_feed: Feed = ARBEITNOW,
    max_gap_days: int = 14,
) -> DataFrame:
    """Match each ``feed`` posting to the closest-dated ``other_feed`` posting by employer and title.

    Ties break on earlier date, then lowest key. ``candidates`` counts matches within ``max_gap_days``.
    """
    keyed = _with_salted_job_key(postings, "company", "title").withColumn(
        "day", unix_date(FIRST_SEEN_DATE)
    )
    is_candidate = col("source") == other_feed.name
    join_keys = ["job", "day", SALT_COLUMN]
    daily = keyed.groupBy(*join_keys).agg(
        count_if(is_candidate).alias("n"),
        F.min(when(is_candidate, col("job_id"))).alias("least"),
    )
    job_window = Window.partitionBy("job").orderBy("day")
    candidates = daily.select(
        *join_keys,
        F.sum("n")
        .over(job_window.rangeBetween(-max_gap_days, max_gap_days))
        .alias("candidates"),
        _first_candidate_by(-col("day"))
        .over(job_window.rangeBetween(-max_gap_days, 0))
        .alias("earlier"),
        _first_candidate_by(col("day"))
        .over(job_window.rangeBetween(1, max_gap_days))
        .alias("later"),
    )
    nearest_matches = candidates.filter("candidates > 0").selectExpr(
        *join_keys,
        "candidates",
        "if(earlier IS NULL OR later.day - day < day - earlier.day, later, earlier) AS nearest",
    )
    matched = keyed.filter(col("source") == feed.name).join(nearest_matches, join_keys)
    return matched.select(
        col("job_id").alias(f"{feed.name}_job_id"),
        col("nearest.least").alias(f"{other_feed.name}_job_id"),
        (col("nearest.day") - col("day")).alias("day_gap"),
        "candidates",
    )


def find_reposts(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find postings starting soon after one with the same feed, employer, title and location ended."""
    keyed = _with_salted_job_key(postings, "company", "title", optional=("location",))
    join_keys = ["source", "job", "day", SALT_COLUMN]
    events = keyed.selectExpr(
        "*",
        f"stack(2, unix_date({FIRST_SEEN_DATE}), NULL, unix_date({LAST_SEEN_DATE}), job_id) AS (day, ends)",
    )
    daily = events.groupBy(*join_keys).agg(F.min("ends").alias("least"))
    lookback_window = (
        Window.partitionBy("source", "job")
        .orderBy("day")
        .rangeBetween(-max_gap_days, -1)
    )
    predecessors = daily.select(
        *join_keys,
        _first_candidate_by(-col("day")).over(lookback_window).alias("ended"),
    )
    starts = keyed.withColumn("day", unix_date(FIRST_SEEN_DATE))
    return starts.join(predecessors.filter("ended IS NOT NULL"), join_keys).selectExpr(
        *POSTING_KEY, "ended.least AS previous_job_id", "day - ended.day AS gap_days"
    )


def vacancies(postings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group postings into connected components by shared URL, or by employer, title and location.

    Each vacancy is identified by its earliest posting's key. The ``keep`` columns are passed through.
    """
    keyed = postings.select(
        *POSTING_KEY,
        *keep,
        FIRST_SEEN_DATE,
        when(~is_blank(col("url")), concat(lit("url "), "url")).alias("url"),
        _build_job_key("company", "title", "location").alias("job"),
        monotonically_increasing_id().alias("node"),
    )
    # Materialize so that the generated node IDs are stable across reads.
    nodes = materialize(keyed, "nodes")
    links = nodes.selectExpr("node", "explode(array_compact(array(url, job))) AS link")
    members = nodes.join(connected_components_by_key(links), "node", "left")
    grouped = with_group_totals(
        members.withColumn("vacancy", coalesce("root", "node")),
        "vacancy",
        spread_by="node",
        earliest=(F.min, struct(FIRST_SEEN_DATE, *POSTING_KEY)),
        vacancy_size=(F.sum, lit(1)),
    )
    vacancy_key = (
        col(f"earliest.{name}").alias(f"vacancy_{name}") for name in POSTING_KEY
    )
    return grouped.select(*POSTING_KEY, *vacancy_key, "vacancy_size", *keep)


def compute_demand_per_vacancy(tagged: DataFrame) -> DataFrame:
    """Count postings and distinct :func:`vacancies` per skill, and compute their ratio."""
    members = vacancies(tagged, keep=("skills",))
    vacancy_key = [f"vacancy_{name}" for name in POSTING_KEY]
    counts = (
        skill_facts(members, keep=vacancy_key)
        .groupBy("skill")
        .agg(
            count("*").alias("mention_count"),
            count_distinct(*vacancy_key).alias("vacancies"),
        )
    )
    return counts.withColumn("inflation", col("mention_count") / col("vacancies"))


def _first_candidate_by(sort_key: Column) -> Column:
    """Aggregate to the first candidate ``day`` by ``sort_key`` and its lowest key, ``least``."""
    return F.min(
        when(isnotnull("least"), struct(sort_key.alias("order"), "day", "least"))
    )


def _build_job_key(*required: str, optional: tuple[str, ...] = ()) -> Column:
    """Concatenate normalized columns into a key that is null if any required part is null.

    Normalization removes line breaks, so a newline is a safe delimiter.
    """
    parts = [fold(col(name)) for name in required]
    parts += [coalesce(fold(col(name)), lit("")) for name in optional]
    return concat(*(concat(part, lit("\n")) for part in parts))


def _with_salted_job_key(
    postings: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Return salted postings with a non-null job key, materialized once for both join sides."""
    job_key = _build_job_key(*required, optional=optional).alias("job")
    keyed = postings.select(*POSTING_KEY, FIRST_SEEN_DATE, LAST_SEEN_DATE, job_key)
    return with_salt(
        materialize(keyed, "jobs").filter("job IS NOT NULL"), spread_by="job_id"
    )
