WITH base_gold AS (
    WITH contents AS (${parts/base_postings}),
    dictionary AS (FROM skill_rules),
    labelled AS (${parts/labelled})
    SELECT gold_table, label, skill, n AS old_n FROM (${parts/counts})
)
SELECT gold_table, label, skill, coalesce(max(old_n), 0) AS old_n, coalesce(max(n), 0) AS n
FROM (FROM base_gold UNION ALL BY NAME FROM (${gold_aggregate}))
GROUP BY ALL
