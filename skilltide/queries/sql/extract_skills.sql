SELECT source, job_id, skills FROM (${parts/tagged_postings})
