-- Given sightings: one row per posting.
SELECT source, job_id, title, company, location, url, description, tags, remote, posted_at,
       min(ingestion_date) OVER posting AS first_seen_ingestion_date,
       max(ingestion_date) OVER posting AS last_seen_ingestion_date,
       count(DISTINCT ingestion_date) OVER posting AS times_seen
FROM (${parts/ordered_sightings})
WINDOW posting AS (PARTITION BY source, job_id)
QUALIFY sighting_no = 1
