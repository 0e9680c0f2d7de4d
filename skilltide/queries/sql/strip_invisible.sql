SELECT source, job_id, title,
       regexp_replace(title, '[\x{AD}\x{200B}-\x{200D}]', '', 'g') AS visible_title
FROM (${dedup_postings})
