SELECT source, job_id, title, company, location, url, description, tags, remote, posted_at,
       ingestion_date, _bronze_ingested_at
FROM (${parts/bronze_sightings})
