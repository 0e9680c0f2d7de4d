WITH pages AS (${parts/pages}),
pulls AS (
    SELECT pull_id,
           bool_or(readable) FILTER (source = 'remoteok') AS array_readable,
           count(*) FILTER (source = 'arbeitnow' AND counted) AS pages_counted,
           count(*) FILTER (source = 'arbeitnow' AND filled AND NOT counted) AS pages_ignored
    FROM (SELECT DISTINCT pull_id FROM feed_responses) LEFT JOIN pages USING (pull_id)
    GROUP BY pull_id
)
SELECT pulls.pull_id,
       CASE array_readable WHEN true THEN 'ok' WHEN false THEN 'unreadable' ELSE 'absent' END
           AS array_status,
       pages_counted,
       CASE WHEN pages_counted = 50 THEN 'page_limit'
            WHEN next_page.page IS NULL THEN 'absent'
            WHEN next_page.readable THEN 'empty'
            ELSE 'unreadable' END AS stop_reason,
       pages_ignored
FROM pulls LEFT JOIN pages next_page
    ON next_page.pull_id = pulls.pull_id AND source = 'arbeitnow' AND page = pages_counted + 1
