"""Skill demand over time.

Postings are aggregated first. Subsequent window functions and date expansions operate on one row
per day, label and skill, so their size does not depend on the number of postings.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    pmod,
    unix_date,
)

from skilltide.functions.dates import utc_day, week_end, week_start
from skilltide.operators.contents import ContentHistory
from skilltide.operators.dedup import FIRST_SEEN_DATE, LAST_SEEN_DATE, drop_null_keys
from skilltide.operators.demand import count_skills, group_total, mentions, skill_facts
from skilltide.operators.enrich import enrich
from skilltide.operators.normalize import INGESTION_DATE, INGESTED_AT, POSTING_KEY
from skilltide.operators.ranking import with_rank
from skilltide.operators.timeline import count_active
from skilltide.rules import DOMAIN, Rulebook
from skilltide.sources.constants import create_empty_df


def get_observed_period(observations: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last dates on which any posting was observed."""
    first, last = (
        drop_null_keys(observations)
        .agg(F.min(INGESTION_DATE), F.max(INGESTION_DATE))
        .first()
    )
    return first, last


def compute_weekly_demand(postings: DataFrame) -> DataFrame:
    """Compute mentions, share and prior-week mentions by first-seen week, domain and skill."""
    weekly = postings.withColumn("week_start", week_start(col(FIRST_SEEN_DATE)))
    demand = mentions(count_skills(weekly, "week_start", DOMAIN), "week_start", DOMAIN)
    prior_week_window = _trailing_window(col("week_start"), 7, 7)
    return demand.withColumns(
        {
            "share": col("mention_count") / col("posting_count"),
            "previous_count": coalesce(
                F.sum("mention_count").over(prior_week_window), lit(0)
            ),
        }
    )


def compute_active_demand(postings: DataFrame) -> DataFrame:
    """Count active postings per day, domain and skill, with a seven-day moving average."""
    facts = skill_facts(postings, keep=(DOMAIN, FIRST_SEEN_DATE, LAST_SEEN_DATE))
    daily = count_active(
        facts, (DOMAIN, "skill"), col(FIRST_SEEN_DATE), date_add(LAST_SEEN_DATE, 1)
    )
    moving_avg = F.sum("active").over(_trailing_window(col("day"), 6, 0)) / 7
    return daily.withColumn("average_7d", moving_avg).withColumnRenamed(
        "active", "active_postings"
    )


def rank_rising_skills(
    postings: DataFrame, last_day: date | None, period_days: int = 28
) -> DataFrame:
    """Rank skills by the period-over-period change in their share of new postings.

    Periods are counted back from ``last_day``. A period is reported only if both it and the
    previous period have postings.
    """
    end_date = lit(last_day).cast("date")
    days_left = pmod(datediff(end_date, FIRST_SEEN_DATE), lit(period_days))
    counts = count_skills(
        postings.withColumn("ending", date_add(FIRST_SEEN_DATE, days_left)), "ending"
    )
    # Emit each count twice: for its own period, and as the next period's previous_count.
    stacked = counts.selectExpr(
        "skill",
        f"stack(2, ending, n, 0L, date_add(ending, {period_days}), 0L, n)"
        " AS (period_end, mention_count, previous_count)",
    )
    period_counts = stacked.groupBy("period_end", "skill").agg(
        F.sum("mention_count").alias("mention_count"),
        F.sum("previous_count").alias("previous_count"),
    )
    with_totals = period_counts.withColumns(
        {
            "postings": group_total("mention_count", "period_end").cast(
                "decimal(18, 0)"
            ),
            "previous_postings": group_total("previous_count", "period_end").cast(
                "decimal(18, 0)"
            ),
        }
    ).filter("skill IS NOT NULL AND postings > 0 AND previous_postings > 0")
    # Use a common denominator and rank by the exact numerator so that equal changes tie.
    numerator = expr("mention_count * previous_postings - previous_count * postings")
    share_change = numerator.cast("double") / expr(
        "double(postings * previous_postings)"
    )
    return with_rank(with_totals, ["period_end"], [numerator.desc(), "skill"]).select(
        *period_counts.columns, share_change.alias("share_change"), "position"
    )


def forecast_demand(
    postings: DataFrame,
    first_day: date | None,
    last_day: date | None,
    weeks_ahead: int = 4,
) -> DataFrame:
    """Forecast weekly mentions per domain and skill using least-squares linear regression.

    Only complete weeks within the date range are used. Weeks without mentions contribute nothing
    to the two sums used for the fit, so they do not need to be zero-filled.
    """
    first_monday = first_day and first_day + timedelta(days=-first_day.weekday() % 7)
    weeks = ((last_day - first_monday).days + 1) // 7 if first_monday else 0
    if weeks < 2:
        schema = "domain string, skill string, week_start date, slope double, forecast double"
        return create_empty_df(postings.sparkSession, schema)

    with_week = postings.withColumn(
        "week", floor(datediff(FIRST_SEEN_DATE, lit(first_monday)) / 7)
    )
    facts = skill_facts(
        with_week.filter(col("week").between(0, weeks - 1)), keep=(DOMAIN, "week")
    )
    mean_week = (weeks - 1) / 2
    sum_of_squares = weeks * (weeks**2 - 1) / 12
    coefficients = facts.groupBy(DOMAIN, "skill").agg(
        (count("*") / weeks).alias("mean"),
        (F.sum(col("week") - mean_week) / sum_of_squares).alias("slope"),
    )
    future_weeks = coefficients.withColumn(
        "week", explode(lit(list(range(weeks, weeks + weeks_ahead))))
    )
    prediction = col("mean") + col("slope") * (col("week") - mean_week)
    return future_weeks.select(
        DOMAIN,
        "skill",
        date_add(lit(first_monday), col("week") * 7).alias("week_start"),
        "slope",
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def build_weekly_demand_snapshots(
    observations: DataFrame, rules: Rulebook
) -> DataFrame:
    """Build snapshots of skill demand by domain from the rows ingested as of each Sunday.

    The history is not recomputed per week. A posting's first-seen content changes only when a
    late-arriving row has an earlier date, so each content version is enriched once and counted
    until it is superseded.
    """
    sunday = week_end(utc_day(col(INGESTED_AT)))
    last_sunday = lit(observations.agg(F.max(sunday)).first()[0]).cast("date")
    content_history = ContentHistory(observations)

    window = Window.partitionBy(*POSTING_KEY).orderBy("since")
    ingestion_date = col(INGESTION_DATE)
    prior_min_date = F.min(ingestion_date).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        content_history.earliest_per("since", sunday)
        .withColumn("replaces", coalesce(ingestion_date < prior_min_date, lit(True)))
        .filter("replaces")
        .withColumn(
            "until", coalesce(lead("since").over(window), date_add(last_sunday, 7))
        )
        .select(*POSTING_KEY, "since", "until", "digest")
    )
    enriched = enrich(
        content_history.with_content(versions), rules.skills, [rules.domain]
    )
    facts = skill_facts(enriched, keep=(DOMAIN, "since", "until"))
    snapshots = count_active(
        facts, (DOMAIN, "skill"), col("since"), col("until"), step_days=7
    )
    return snapshots.withColumnsRenamed(
        {"day": "snapshot_day", "active": "mention_count"}
    )


def _trailing_window(
    date_col: Column, max_days_back: int, min_days_back: int
) -> Window:
    window = Window.partitionBy(DOMAIN, "skill").orderBy(unix_date(date_col))
    return window.rangeBetween(-max_days_back, -min_days_back)
