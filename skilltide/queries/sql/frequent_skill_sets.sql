WITH RECURSIVE postings AS (
    SELECT domain, skills, count(*) OVER (PARTITION BY domain) AS total
    FROM (${parts/labelled_postings})
    WHERE domain != 'other/uncategorized'
),
frequent AS (
    SELECT domain, list(skill) AS frequent_skills
    FROM (
        SELECT domain, skill FROM postings, unnest(skills) listed(skill)
        GROUP BY domain, skill, total HAVING count(*) >= 3 AND count(*) * 20 >= total
    )
    GROUP BY domain
),
subsets AS (
    SELECT domain, total, list_intersect(skills, frequent_skills) AS choices, []::VARCHAR[] AS chosen
    FROM postings JOIN frequent USING (domain)
    UNION ALL
    SELECT domain, total, choices, list_append(chosen, skill)
    FROM (SELECT *, unnest(choices) AS skill FROM subsets)
    WHERE len(chosen) = 0 OR skill > chosen[-1]
)
SELECT domain, array_to_string(chosen, ', ') AS skill_set, len(chosen)::INTEGER AS set_size,
       count(*) AS postings, count(*) / total AS support
FROM subsets
WHERE len(chosen) >= 2
GROUP BY domain, chosen, total
HAVING count(*) >= 3 AND count(*) * 20 >= total
