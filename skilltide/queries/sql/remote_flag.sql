SELECT source, job_id, ingestion_date, raw_remote AS raw, remote FROM (${parts/bronze_records})
