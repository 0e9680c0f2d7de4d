-- The postings known before the last seven days of ingest.
WITH sightings AS (
    FROM (${union_feeds})
    QUALIFY _bronze_ingested_at::DATE <= max(_bronze_ingested_at::DATE) OVER () - 7
)
FROM (${parts/postings})
