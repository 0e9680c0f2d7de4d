WITH judged AS MATERIALIZED (
    SELECT *, count(_corrupt_record) OVER (PARTITION BY source, _source_file) > 0 AS withdrawn
    FROM (${parts/bronze_sightings})
),
affected AS (SELECT DISTINCT source, job_id FROM judged WHERE withdrawn),
repaired AS (
    WITH sightings AS (FROM judged WHERE NOT withdrawn),
    contents AS (${parts/postings}),
    dictionary AS (FROM skill_rules)
    FROM (${parts/labelled})
)
SELECT source, job_id,
       CASE WHEN r.times_seen IS NULL THEN 'deleted'
            WHEN (r.title, r.company, r.location, r.url, r.description, r.tags, r.remote, r.posted_at)
                 IS DISTINCT FROM
                 (b.title, b.company, b.location, b.url, b.description, b.tags, b.remote, b.posted_at)
                THEN 'replaced'
            WHEN r.times_seen < b.times_seen THEN 'shortened'
            ELSE 'unchanged' END AS change,
       r.title, r.first_seen_ingestion_date, r.last_seen_ingestion_date, r.times_seen,
       domain, broad_field, list_sort(skills) AS skills
FROM affected
JOIN (${dedup_postings}) b USING (source, job_id)
LEFT JOIN repaired r USING (source, job_id)
