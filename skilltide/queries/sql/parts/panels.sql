-- Given gold: the dashboard's panels.
WITH sizes AS (FROM gold WHERE displayed AND skill IS NULL),
labels AS (
    SELECT 'domain' AS taxonomy, label, place FROM (${parts/displayed_domains})
    UNION ALL
    SELECT taxonomy, label, row_number() OVER (ORDER BY n DESC, label)
    FROM sizes WHERE taxonomy = 'broad_field'
),
bars AS (
    SELECT taxonomy, label, list(skill ORDER BY n, skill) AS skills, list(n ORDER BY n, skill) AS counts
    FROM (
        FROM gold WHERE skill IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY taxonomy, label ORDER BY n DESC, skill) <= 10
    )
    GROUP BY ALL
)
SELECT taxonomy, label, place::INTEGER AS "position", coalesce(n, 0) AS posting_count,
       coalesce(skills, []) AS skills, coalesce(counts, []) AS mention_counts
FROM labels LEFT JOIN sizes USING (taxonomy, label) LEFT JOIN bars USING (taxonomy, label)
