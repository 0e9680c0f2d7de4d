-- Given lines(source, ingestion_date, line): Gold once they are ingested after the Bronze history.
WITH records AS (${parts/line_records}),
sightings AS (
    FROM (${union_feeds})
    UNION ALL BY NAME
    SELECT *, TIMESTAMP 'infinity' AS _bronze_ingested_at FROM (${parts/typed_records})
),
contents AS (${parts/postings}),
dictionary AS (FROM skill_rules),
labelled AS (${parts/labelled})
FROM (${parts/counts})
