WITH postings AS (${parts/folded_postings}),
pairs AS (
    SELECT r.job_id AS remoteok_job_id, a.job_id AS arbeitnow_job_id,
           (a.first_seen_ingestion_date - r.first_seen_ingestion_date)::INTEGER AS day_gap
    FROM postings r JOIN postings a USING (employer, job_title)
    WHERE r.source = 'remoteok' AND a.source = 'arbeitnow' AND abs(day_gap) <= 14
)
SELECT *, count(*) OVER (PARTITION BY remoteok_job_id) AS candidates
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY remoteok_job_id ORDER BY abs(day_gap), day_gap, arbeitnow_job_id
) = 1
