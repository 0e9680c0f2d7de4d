SELECT source, job_id, ingestion_date, raw_url AS raw, url FROM (${parts/bronze_records})
