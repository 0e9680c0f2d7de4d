SELECT source, job_id, description_clean, matching_text FROM (${parts/cleaned_postings})
