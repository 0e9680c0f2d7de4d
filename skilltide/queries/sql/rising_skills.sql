WITH postings AS (
    SELECT skills, newest - ((newest - first_seen_ingestion_date) // 28 * 28)::INTEGER AS period_end
    FROM (SELECT *, max(last_seen_ingestion_date) OVER () AS newest FROM (${parts/tagged_postings}))
),
sizes AS (SELECT period_end, count(*) AS n FROM postings GROUP BY period_end),
compared AS (
    SELECT s.period_end, skill, s.n AS total, earlier.n AS previous_total,
           count(*) FILTER (facts.period_end = s.period_end) AS mention_count,
           count(*) FILTER (facts.period_end = earlier.period_end) AS previous_count,
           mention_count * earlier.n - previous_count * s.n AS gain
    FROM sizes s JOIN sizes earlier ON earlier.period_end = s.period_end - 28
    JOIN (SELECT period_end, unnest(skills) AS skill FROM postings) facts
        ON facts.period_end IN (s.period_end, earlier.period_end)
    GROUP BY s.period_end, skill, s.n, earlier.n
)
SELECT period_end, skill, mention_count, previous_count,
       gain / (total * previous_total) AS share_change,
       row_number() OVER (PARTITION BY period_end ORDER BY gain DESC, skill)::INTEGER AS "position"
FROM compared
