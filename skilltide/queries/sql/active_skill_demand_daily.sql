WITH facts AS (
    SELECT domain, unnest(skills) AS skill,
           generate_series(first_seen_ingestion_date, last_seen_ingestion_date, INTERVAL 1 DAY) AS days
    FROM (${parts/labelled_postings})
)
SELECT "day", domain, skill, count(*) AS active_postings,
       sum(active_postings) OVER (
           PARTITION BY domain, skill ORDER BY "day" RANGE INTERVAL 6 DAYS PRECEDING
       ) / 7 AS average_7d
FROM (SELECT unnest(days)::DATE AS "day", domain, skill FROM facts)
GROUP BY "day", domain, skill
