SELECT source, job_id, trim(regexp_replace(description, '<[^>]+>', ' ', 'g'), ' ') AS stripped
FROM (${dedup_postings})
