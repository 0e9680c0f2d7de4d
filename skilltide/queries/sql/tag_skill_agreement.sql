WITH texts AS (
    SELECT source, job_id, unnest([prose_text, tag_text]) AS text, unnest([false, true]) AS is_tags
    FROM (${parts/cleaned_postings})
),
dictionary AS (FROM skill_rules),
findings AS (
    SELECT source, job_id, skill, bool_or(NOT is_tags) AS in_text, bool_or(is_tags) AS in_tags
    FROM texts JOIN (${parts/skill_evidence}) USING (text)
    GROUP BY ALL
)
SELECT source, skill,
       count(*) FILTER (in_text AND in_tags) AS in_both,
       count(*) FILTER (NOT in_tags) AS text_only,
       count(*) FILTER (NOT in_text) AS tags_only,
       in_both / nullif(in_both + text_only, 0) AS tag_recall
FROM findings
GROUP BY source, skill
