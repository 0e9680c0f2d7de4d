SELECT pull_id, source, page, element_no,
       source AS _source, strftime(pulled_at, '%Y-%m-%dT%H:%M:%SZ') AS _ingested_at
FROM (${parts/response_records})
