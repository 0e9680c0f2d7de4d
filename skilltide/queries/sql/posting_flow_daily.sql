WITH postings AS (${posting_recurrence}),
days AS (
    SELECT source, unnest(generate_series(
        min(first_seen_ingestion_date), max(last_seen_ingestion_date), INTERVAL 1 DAY
    ))::DATE AS "day"
    FROM postings GROUP BY source
),
seen AS (
    SELECT source, ingestion_date AS "day", count(DISTINCT job_id) AS n
    FROM (${parts/bronze_records}) GROUP BY ALL
)
SELECT source, "day", coalesce(n, 0) AS seen_postings,
       count(*) FILTER ("day" = first_seen_ingestion_date) AS new_postings,
       count(*) FILTER ("day" = last_seen_ingestion_date) AS ending_postings,
       count(*) FILTER ("day" BETWEEN first_seen_ingestion_date AND last_seen_ingestion_date)
           AS active_postings
FROM days LEFT JOIN seen USING (source, "day") JOIN postings USING (source)
GROUP BY ALL
