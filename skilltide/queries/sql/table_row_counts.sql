WITH labelled AS (${parts/labelled_postings}),
gold_tables AS (
    SELECT unnest(['domain_summary', 'broad_field_summary',
                   'skill_demand_by_domain', 'skill_demand_by_broad_field']) AS gold_table
)
SELECT gold_table AS table_name, 'gold' AS layer,
       count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS count_total
FROM gold_tables LEFT JOIN (${parts/counts}) USING (gold_table)
GROUP BY gold_table
UNION ALL SELECT 'bronze_remoteok', 'bronze', count(*), NULL FROM bronze_remoteok
UNION ALL SELECT 'bronze_arbeitnow', 'bronze', count(*), NULL FROM bronze_arbeitnow
UNION ALL SELECT 'cleaned_postings', 'silver', count(*), NULL FROM labelled
UNION ALL SELECT 'posting_skills', 'silver', count(*), NULL FROM labelled, unnest(skills)
UNION ALL SELECT 'skill_dictionary', 'silver', count(*), NULL FROM skill_rules
