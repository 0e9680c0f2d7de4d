WITH tagged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (${parts/tagged_postings})
),
hits AS (${parts/rule_hits})
SELECT taxonomy, stage, won.label AS winner, lost.label AS loser,
       count(DISTINCT row_no) AS postings, min(title) AS example_title
FROM hits won JOIN hits lost USING (row_no, taxonomy, stage) JOIN tagged USING (row_no)
WHERE won.hit_no = 1 AND lost.label != won.label
GROUP BY ALL
