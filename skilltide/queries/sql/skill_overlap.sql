SELECT DISTINCT source, job_id, taxonomy, label
FROM (${posting_skills}) JOIN label_rules ON kind = 'skill' AND term = skill
