WITH fields AS (
    SELECT source, ingestion_date, try_cast(line AS JSON) AS record,
           unnest(list_distinct(json_keys(record))) AS field
    FROM landing_lines
),
fill AS (
    SELECT source, field, count(*) FILTER (filled) AS filled_rows,
           min(ingestion_date) FILTER (filled) AS first_day
    FROM (SELECT *, (record ->> ('/' || field)) IS NOT NULL AS filled FROM fields)
    GROUP BY ALL
),
totals AS (SELECT source, sum(row_count) AS total FROM (${bronze_restart_recovery}) GROUP BY source)
SELECT source, field, filled_rows, (total - filled_rows)::BIGINT AS null_rows, first_day
FROM fill JOIN totals USING (source)
