WITH postings AS (
    SELECT date_trunc('week', first_seen_ingestion_date)::DATE AS week_start, domain, skills,
           count(*) OVER (PARTITION BY week_start, domain) AS posting_count
    FROM (${parts/labelled_postings})
),
weekly AS (
    SELECT week_start, domain, skill, count(*) AS mention_count, posting_count
    FROM postings, unnest(skills) listed(skill)
    GROUP BY ALL
)
SELECT w.*, w.mention_count / w.posting_count AS "share",
       coalesce(earlier.mention_count, 0) AS previous_count
FROM weekly w LEFT JOIN weekly earlier
    ON earlier.domain = w.domain AND earlier.skill = w.skill AND earlier.week_start = w.week_start - 7
