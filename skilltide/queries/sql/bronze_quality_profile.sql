SELECT source, ingestion_date,
       count(*) AS row_count,
       count(_corrupt_record) AS corrupt_rows,
       count(*) FILTER (job_id IS NULL) AS null_key_rows,
       count(DISTINCT job_id) AS postings,
       row_count - null_key_rows - postings AS repeat_rows,
       count(job_id) FILTER (regexp_full_match(coalesce(title, ''), '[\t-\r\x{85}\pZ]*'))
           AS blank_title_rows,
       count(job_id) FILTER (raw_tags IS NOT NULL AND tags IS NULL) AS bad_tags_rows,
       count(job_id) FILTER (raw_time IS NOT NULL AND posted_at IS NULL) AS bad_time_rows
FROM (${parts/bronze_sightings})
GROUP BY source, ingestion_date
