SELECT source, ingestion_date - back::INTEGER AS window_start, count(*) AS sightings,
       count(*) FILTER (job_id IS NULL) AS null_key_rows, count(DISTINCT job_id) AS postings
FROM (SELECT *, unnest(range(7)) AS back FROM (${parts/bronze_records}))
GROUP BY ALL
