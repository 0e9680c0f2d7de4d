-- The Bronze rows of both feeds under common names, tags and posting time still as text.
SELECT 'remoteok' AS source, id AS job_id, "position" AS title, company, location,
       coalesce(apply_url, url) AS url, description, true AS remote,
       tags AS raw_tags, epoch AS raw_time, apply_url AS raw_url, NULL AS raw_remote,
       ingestion_date, make_timestamp(epoch_us(_bronze_ingested_at)) AS _bronze_ingested_at,
       _source_file, _corrupt_record
FROM bronze_remoteok
UNION ALL
SELECT 'arbeitnow', slug, title, company_name, location,
       url, description, remote = 'true',
       tags, created_at, url, remote,
       ingestion_date, make_timestamp(epoch_us(_bronze_ingested_at)),
       _source_file, _corrupt_record
FROM bronze_arbeitnow
