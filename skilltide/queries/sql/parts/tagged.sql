-- Given contents and dictionary: the cleaned rows, each with its skills.
WITH cleaned AS (${parts/cleaned}),
texts AS (SELECT matching_text AS text FROM cleaned),
found AS (
    SELECT text, list(skill ORDER BY skill_order, skill) AS skills
    FROM (SELECT DISTINCT text, skill FROM (${parts/skill_evidence})) JOIN dictionary USING (skill)
    GROUP BY text
)
SELECT cleaned.*, coalesce(skills, []) AS skills
FROM cleaned LEFT JOIN found ON text = matching_text
