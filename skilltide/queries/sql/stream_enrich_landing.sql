WITH lines AS (FROM landing_lines),
records AS (${parts/line_records}),
contents AS (FROM (${parts/typed_records}) WHERE job_id IS NOT NULL),
dictionary AS (FROM skill_rules)
SELECT source, ingestion_date, file_name, line_no, job_id, skills, domain, broad_field
FROM (${parts/labelled})
