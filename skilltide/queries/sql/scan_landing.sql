WITH lines AS (FROM landing_lines), records AS (${parts/line_records})
SELECT source, job_id, title, company, location, url, description, tags, remote, posted_at,
       ingestion_date
FROM (${parts/typed_records})
