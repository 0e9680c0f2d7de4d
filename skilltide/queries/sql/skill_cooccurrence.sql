WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS total FROM (${parts/labelled_postings})
),
facts AS (
    SELECT *, count(*) OVER (PARTITION BY domain, skill) AS n
    FROM (SELECT source, job_id, domain, total, unnest(skills) AS skill FROM postings)
)
SELECT a.domain, a.skill AS skill_a, b.skill AS skill_b,
       count(*) AS together, a.n AS count_a, b.n AS count_b,
       together / (a.n + b.n - together) AS jaccard,
       (together / a.n) * (a.total / b.n) AS lift
FROM facts a JOIN facts b USING (source, job_id)
WHERE a.skill < b.skill
GROUP BY a.domain, a.total, a.skill, b.skill, a.n, b.n
