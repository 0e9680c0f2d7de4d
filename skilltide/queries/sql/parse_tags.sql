SELECT source, job_id, ingestion_date, raw_tags AS raw, tags FROM (${parts/bronze_sightings})
