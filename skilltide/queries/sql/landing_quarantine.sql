SELECT source, ingestion_date, file_name, line_no,
       CASE WHEN source NOT IN ('remoteok', 'arbeitnow') THEN 'unknown_feed'
            WHEN regexp_full_match(line, '[\t-\r\x{85}\pZ]*') THEN 'blank'
            WHEN json_type(try_cast(line AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (line ->> if(source = 'remoteok', 'id', 'slug')) IS NULL THEN 'no_key'
       END AS reason,
       line
FROM landing_lines
WHERE reason IS NOT NULL
