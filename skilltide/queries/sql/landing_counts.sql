WITH records AS (SELECT pull_id, source, count(*) AS n FROM (${parts/response_records}) GROUP BY ALL),
shards AS (SELECT pull_id, source, count_if(counted) AS n FROM (${parts/pages}) GROUP BY ALL)
SELECT pull_id, coalesce(source, 'total') AS source, ingestion_date,
       coalesce(sum(records.n), 0)::BIGINT AS records, sum(shards.n)::BIGINT AS shards
FROM shards LEFT JOIN records USING (pull_id, source) JOIN (${run_timestamps}) USING (pull_id)
GROUP BY pull_id, ingestion_date, ROLLUP (source)
