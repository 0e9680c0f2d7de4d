-- Given lines(source, line, ...): those of known feeds that are JSON objects, with their fields.
WITH objects AS (
    SELECT *, try_cast(line AS JSON) AS record, source = 'remoteok' AS is_remoteok
    FROM lines
    WHERE source IN ('remoteok', 'arbeitnow')
)
SELECT * EXCLUDE (line, record, is_remoteok),
       record ->> if(is_remoteok, 'id', 'slug') AS job_id,
       record ->> if(is_remoteok, 'position', 'title') AS title,
       record ->> if(is_remoteok, 'company', 'company_name') AS company,
       record ->> 'location' AS location,
       coalesce(if(is_remoteok, record ->> 'apply_url', NULL), record ->> 'url') AS url,
       record ->> 'description' AS description,
       is_remoteok OR (record ->> 'remote') = 'true' AS remote,
       record ->> 'tags' AS raw_tags,
       record ->> if(is_remoteok, 'epoch', 'created_at') AS raw_time
FROM objects
WHERE json_type(record) = 'OBJECT'
