SELECT source, job_id, skill, bool_or(clean) AS clean FROM (${skill_match_context}) GROUP BY ALL
