SELECT source, job_id, skill, category, domain, broad_field
FROM (${skills_with_labels}) LEFT JOIN skill_rules USING (skill)
