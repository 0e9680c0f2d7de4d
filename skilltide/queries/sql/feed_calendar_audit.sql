WITH deliveries AS (
    SELECT source, ingestion_date AS "day", _source_file,
           _bronze_ingested_at::DATE - ingestion_date AS delay
    FROM (${parts/bronze_records})
),
days AS (
    SELECT unnest(generate_series(min("day"), max("day"), INTERVAL 1 DAY))::DATE AS "day"
    FROM deliveries
)
SELECT source, "day",
       count(delay) AS row_count,
       count(DISTINCT _source_file) AS files,
       count(*) FILTER (delay > 0) AS late_rows,
       max(delay)::INTEGER AS max_delay_days,
       CASE WHEN row_count = 0 THEN 'missing' WHEN late_rows > 0 THEN 'late' ELSE 'ok' END AS status
FROM days CROSS JOIN (VALUES ('remoteok'), ('arbeitnow')) feeds(source)
LEFT JOIN deliveries USING (source, "day")
GROUP BY source, "day"
