WITH gaps AS (
    SELECT *, seen - lag(seen) OVER (PARTITION BY source, job_id ORDER BY seen) AS gap
    FROM (
        SELECT DISTINCT source, job_id, ingestion_date AS seen
        FROM (${parts/bronze_records}) WHERE job_id IS NOT NULL
    )
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap IS NULL OR gap > 3) OVER (PARTITION BY source, job_id ORDER BY seen)
               AS spell
    FROM gaps
)
SELECT source, job_id, spell::INTEGER AS spell_no,
       min(seen) AS start_day, max(seen) AS end_day, count(*) AS days_seen,
       (start_day - lag(end_day) OVER (PARTITION BY source, job_id ORDER BY spell))::INTEGER AS gap_days
FROM numbered
GROUP BY source, job_id, spell
