SELECT source, job_id, description_clean FROM (${parts/cleaned_postings})
