WITH listed AS (
    SELECT slug AS job_id, ingestion_date, _bronze_ingested_at,
           list_sort(list_distinct([
               nullif(trim(regexp_replace(lower(entry), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '')
               FOR entry IN json_extract_string(try_cast(job_types AS JSON), '$[*]')
           ])) AS kinds
    FROM bronze_arbeitnow
),
stated AS (
    SELECT job_id, first(kinds ORDER BY ingestion_date, _bronze_ingested_at, kinds) AS kinds
    FROM listed WHERE len(kinds) > 0 GROUP BY job_id
),
postings AS (
    SELECT job_id, domain, count(*) OVER (PARTITION BY domain) AS total
    FROM (${postings_dim}) WHERE source = 'arbeitnow'
)
SELECT domain, job_type, count(*) AS postings, count(*) / total AS "share"
FROM postings JOIN stated USING (job_id), unnest(kinds) offered(job_type)
GROUP BY domain, job_type, total
