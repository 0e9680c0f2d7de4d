SELECT source, ingestion_date, file_name, count(*) AS row_count,
       count(*) FILTER (json_type(try_cast(line AS JSON)) IS DISTINCT FROM 'OBJECT') AS corrupt_count
FROM landing_lines
WHERE source IN ('remoteok', 'arbeitnow') AND NOT regexp_full_match(line, '[\t-\r\x{85}\pZ]*')
GROUP BY ALL
