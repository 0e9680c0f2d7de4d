SELECT source, job_id, unnest(skills) AS skill, domain, broad_field
FROM (${parts/labelled_postings})
