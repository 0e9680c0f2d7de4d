WITH to_fold AS (FROM (${union_feeds}) WHERE job_id IS NOT NULL)
SELECT ingestion_date, employer, job_title,
       count(DISTINCT job_id) FILTER (source = 'remoteok') AS remoteok_postings,
       count(DISTINCT job_id) FILTER (source = 'arbeitnow') AS arbeitnow_postings
FROM (${parts/folded})
WHERE employer IS NOT NULL AND job_title IS NOT NULL
GROUP BY ALL
HAVING remoteok_postings > 0 AND arbeitnow_postings > 0
