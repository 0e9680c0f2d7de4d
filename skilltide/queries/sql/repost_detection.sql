WITH postings AS (${parts/folded_postings})
SELECT source, later.job_id, ended.job_id AS previous_job_id,
       (later.first_seen_ingestion_date - ended.last_seen_ingestion_date)::INTEGER AS gap_days
FROM postings later JOIN postings ended USING (source, employer, job_title)
WHERE later.place IS NOT DISTINCT FROM ended.place AND gap_days BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY source, later.job_id ORDER BY gap_days, ended.job_id) = 1
