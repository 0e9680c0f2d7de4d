SELECT source, job_id,
       min(ingestion_date) AS first_seen_ingestion_date,
       max(ingestion_date) AS last_seen_ingestion_date,
       count(DISTINCT ingestion_date) AS times_seen
FROM (${parts/bronze_records})
WHERE job_id IS NOT NULL
GROUP BY ALL
