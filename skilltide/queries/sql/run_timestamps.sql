SELECT pull_id, started::DATE AS ingestion_date,
       strftime(started, '%Y-%m-%dT%H:%M:%SZ') AS ingested_at,
       strftime(started, '%Y-%m-%d %H:%M UTC') AS report_stamp
FROM (
    SELECT pull_id, make_timestamp(epoch_us(min(pulled_at))) AS started
    FROM feed_responses GROUP BY pull_id
)
