WITH drafted AS (${parts/drafted_postings}),
old_facts AS (${posting_skills}),
new_facts AS (SELECT source, job_id, unnest(skills) AS skill FROM drafted),
changes AS (
    SELECT *, 'added' AS "action" FROM (FROM new_facts EXCEPT FROM old_facts)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_facts EXCEPT FROM new_facts)
)
SELECT changes.*, domain, broad_field FROM changes JOIN drafted USING (source, job_id)
