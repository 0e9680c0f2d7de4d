SELECT source, job_id, unnest(skills) AS skill FROM (${parts/tagged_postings})
