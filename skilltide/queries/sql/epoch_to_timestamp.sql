SELECT source, job_id, ingestion_date, raw_time AS raw, posted_at FROM (${parts/bronze_sightings})
