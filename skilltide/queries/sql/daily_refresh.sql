WITH lines AS (SELECT source, ingestion_date, line FROM landing_lines)
SELECT gold_table, label, skill, category, n FROM (${parts/refreshed_gold})
