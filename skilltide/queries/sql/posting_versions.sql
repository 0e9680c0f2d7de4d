WITH sightings AS (${union_feeds}),
daily AS (
    SELECT source, job_id, ingestion_date AS valid_from,
           struct_pack(title, company, location, url, description, tags, remote, posted_at) AS shown
    FROM (${parts/ordered_sightings})
    QUALIFY sighting_no = min(sighting_no) OVER (PARTITION BY source, job_id, ingestion_date)
),
edits AS (
    FROM daily
    QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY source, job_id ORDER BY valid_from)
)
SELECT source, job_id, (row_number() OVER history)::INTEGER AS version_no,
       valid_from, lead(valid_from) OVER history AS valid_to, shown.*
FROM edits
WINDOW history AS (PARTITION BY source, job_id ORDER BY valid_from)
