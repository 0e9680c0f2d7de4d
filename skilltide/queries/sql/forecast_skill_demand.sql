WITH weeks AS (
    SELECT date_trunc('week', seen)::DATE AS week_start, row_number() OVER (ORDER BY week_start) AS x
    FROM (
        SELECT unnest(generate_series(
            min(first_seen_ingestion_date), max(last_seen_ingestion_date), INTERVAL 1 DAY
        )) AS seen
        FROM (${posting_recurrence})
    )
    GROUP BY week_start
    HAVING count(*) = 7
),
weekly AS (FROM (${skill_demand_weekly}) SEMI JOIN weeks USING (week_start)),
fitted AS (
    SELECT domain, skill, max(week_start) AS last_week, max(x) AS last_x,
           regr_slope(coalesce(mention_count, 0), x) AS slope,
           regr_intercept(coalesce(mention_count, 0), x) AS intercept
    FROM (SELECT DISTINCT domain, skill FROM weekly) CROSS JOIN weeks
    LEFT JOIN weekly USING (week_start, domain, skill)
    GROUP BY domain, skill
    HAVING count(*) >= 2
)
SELECT domain, skill, last_week + 7 * ahead::INTEGER AS week_start, slope,
       greatest(intercept + slope * (last_x + ahead), 0) AS forecast
FROM fitted, range(1, 5) horizon(ahead)
