SELECT source, job_id, domain, broad_field FROM (${parts/labelled_postings})
