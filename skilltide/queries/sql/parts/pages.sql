-- Each distinct response of a known feed, with its elements and whether they count.
WITH parsed AS (
    SELECT DISTINCT pull_id, source, page, make_timestamp(epoch_us(pulled_at)) AS pulled_at,
           try_cast(body AS JSON) AS document
    FROM feed_responses
    WHERE source IN ('remoteok', 'arbeitnow')
),
judged AS (
    SELECT *,
           json_type(document) IS NOT DISTINCT FROM if(source = 'remoteok', 'ARRAY', 'OBJECT')
               AS readable,
           json_extract(if(source = 'remoteok', document, document -> 'data'), '$[*]') AS elements,
           readable AND coalesce(len(elements), 0) > 0 AS filled
    FROM parsed
)
SELECT *,
       if(source = 'remoteok', readable, page BETWEEN 1 AND 50 AND page = (
           SELECT count(*) FROM judged earlier
           WHERE earlier.pull_id = judged.pull_id AND earlier.source = judged.source
             AND earlier.filled AND earlier.page BETWEEN 1 AND judged.page
       )) AS counted
FROM judged
