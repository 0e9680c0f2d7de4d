WITH sightings AS (${union_feeds}),
sundays AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(_bronze_ingested_at)), max(_bronze_ingested_at), INTERVAL 7 DAYS
    ))::DATE + 6 AS snapshot_day
    FROM sightings
),
contents AS (
    FROM (${parts/ordered_sightings}) JOIN sundays ON _bronze_ingested_at::DATE <= snapshot_day
    QUALIFY sighting_no = min(sighting_no) OVER (PARTITION BY snapshot_day, source, job_id)
),
dictionary AS (FROM skill_rules)
SELECT snapshot_day, domain, skill, count(*) AS mention_count
FROM (${parts/labelled}), unnest(skills) listed(skill)
GROUP BY ALL
