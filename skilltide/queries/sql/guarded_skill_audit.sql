WITH texts AS (SELECT matching_text AS text FROM (${parts/cleaned_postings})),
dictionary AS (FROM skill_rules),
occurring AS (
    SELECT text, skill, bool_or(clean) AS clean FROM (${parts/guarded_occurrences}) GROUP BY ALL
),
evidence AS (
    SELECT text, skill, bool_or(guarded) AS accepted FROM (${parts/skill_evidence}) GROUP BY ALL
),
outcomes AS (FROM occurring FULL JOIN evidence USING (text, skill) JOIN texts USING (text))
SELECT skill, count(clean) AS bare_postings, count(*) FILTER (clean) AS clean_postings,
       count(*) FILTER (accepted) AS accepted_postings, count(accepted) AS found_postings
FROM dictionary LEFT JOIN outcomes USING (skill)
WHERE guarded_term IS NOT NULL
GROUP BY skill
