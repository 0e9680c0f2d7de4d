WITH waiting AS (
    SELECT DISTINCT source, job_id, ingestion_date,
           ingestion_date = min(ingestion_date) OVER (PARTITION BY source, job_id) AS is_first
    FROM (${scan_landing})
    WHERE job_id IS NOT NULL
)
SELECT source, ingestion_date, count(*) AS postings,
       count(*) FILTER (is_first AND times_seen IS NULL) AS new_postings,
       count(*) FILTER (is_first AND ingestion_date < first_seen_ingestion_date)
           AS backdated_postings
FROM waiting LEFT JOIN (${posting_recurrence}) USING (source, job_id)
GROUP BY ALL
