-- Given sightings: those with a key, numbered from each posting's earliest.
SELECT *,
       row_number() OVER (
           PARTITION BY source, job_id
           ORDER BY ingestion_date, _bronze_ingested_at,
                    title NULLS FIRST, company NULLS FIRST, location NULLS FIRST, url NULLS FIRST,
                    description NULLS FIRST,
                    list_transform(tags, lambda tag: coalesce('+' || tag, '')) NULLS FIRST,
                    remote NULLS FIRST, posted_at NULLS FIRST
       ) AS sighting_no
FROM sightings
WHERE job_id IS NOT NULL
