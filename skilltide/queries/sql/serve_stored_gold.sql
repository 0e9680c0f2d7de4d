WITH gold AS MATERIALIZED (${parts/gold})
SELECT gold_table AS result_set, label, skill, n FROM gold WHERE displayed
UNION ALL (
    SELECT 'top_five', label, skill, n FROM gold
    WHERE displayed AND gold_table = 'skill_demand_by_domain'
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, skill) <= 5
)
UNION ALL SELECT 'total_postings', NULL, NULL, count(*) FROM (${posting_recurrence})
UNION ALL SELECT 'skill_count', NULL, NULL, count(*) FROM skill_rules
