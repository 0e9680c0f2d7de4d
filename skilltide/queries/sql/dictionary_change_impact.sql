SELECT domain, skill,
       count(*) FILTER (NOT drafted) AS old_count, count(*) FILTER (drafted) AS new_count
FROM (
    SELECT domain, skill, false AS drafted FROM (${skills_with_labels})
    UNION ALL
    SELECT domain, unnest(skills), true FROM (${parts/drafted_postings})
)
GROUP BY domain, skill
HAVING old_count != new_count
