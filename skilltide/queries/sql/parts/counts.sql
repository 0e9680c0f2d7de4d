-- Given labelled: postings per taxonomy and label (with a null skill), and per label and skill.
WITH by_taxonomy AS (
    SELECT unnest(['domain', 'broad_field']) AS taxonomy, unnest([domain, broad_field]) AS label, skills
    FROM labelled
),
counted AS (
    SELECT taxonomy, label, NULL AS skill FROM by_taxonomy
    UNION ALL
    SELECT taxonomy, label, unnest(skills) FROM by_taxonomy
)
SELECT if(skill IS NULL, taxonomy || '_summary', 'skill_demand_by_' || taxonomy) AS gold_table,
       taxonomy, label, skill, category, count(*) AS n,
       label != if(taxonomy = 'domain', 'other/uncategorized', 'Other') AS displayed
FROM counted LEFT JOIN skill_rules USING (skill)
GROUP BY ALL
