SELECT source, job_id, broad_field, field_stage AS decided_by FROM (${parts/labelled_postings})
