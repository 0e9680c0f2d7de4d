SELECT source, job_id, last_seen_ingestion_date AS last_seen, last_seen + 4 AS expired_on,
       (last_seen - first_seen_ingestion_date + 1)::INTEGER AS listed_days
FROM (${posting_recurrence})
QUALIFY max(last_seen) OVER (PARTITION BY source) - last_seen > 3
