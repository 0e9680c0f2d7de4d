WITH sightings AS (
    FROM (${union_feeds})
    UNION ALL BY NAME
    SELECT source, record ->> 'ref' AS job_id, record ->> 'headline' AS title, ingestion_date
    FROM (SELECT *, try_cast(line AS JSON) AS record FROM landing_lines)
    WHERE source = 'trialboard' AND json_type(record) = 'OBJECT'
),
contents AS (${parts/postings}),
dictionary AS (FROM skill_rules),
all_feeds AS MATERIALIZED (${parts/labelled}),
gold AS (WITH labelled AS (FROM all_feeds) FROM (${parts/counts})),
own AS (WITH labelled AS (FROM all_feeds WHERE source = 'trialboard') FROM (${parts/counts}))
SELECT gold.gold_table, gold.label, gold.skill, gold.category, gold.n, coalesce(own.n, 0) AS feed_n
FROM gold LEFT JOIN own
  ON own.gold_table = gold.gold_table AND own.label = gold.label
 AND own.skill IS NOT DISTINCT FROM gold.skill
