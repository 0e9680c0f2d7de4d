WITH postings AS (${parts/cleaned_postings}),
texts AS (SELECT matching_text AS text FROM postings),
dictionary AS (FROM skill_rules),
clean AS (SELECT DISTINCT text, skill FROM (${parts/guarded_occurrences}) WHERE clean),
vouched_for AS (FROM (${parts/skill_evidence}) WHERE guarded)
SELECT source, job_id, skill, guarded IS NOT NULL AS accepted
FROM postings JOIN clean ON text = matching_text
JOIN dictionary USING (skill)
LEFT JOIN vouched_for USING (text, skill)
WHERE len(needs_any) > 0
