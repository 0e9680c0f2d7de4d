SELECT source, job_id, title, company, location, url, description, tags, remote, posted_at,
       description_clean, first_seen_ingestion_date, last_seen_ingestion_date, times_seen,
       domain, broad_field
FROM (${parts/labelled_postings})
