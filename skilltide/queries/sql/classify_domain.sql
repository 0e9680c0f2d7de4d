SELECT source, job_id, domain, domain_stage AS decided_by FROM (${parts/labelled_postings})
