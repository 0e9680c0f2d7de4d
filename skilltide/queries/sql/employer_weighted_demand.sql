WITH hires AS (
    SELECT domain, employer, skills,
           count(*) OVER (PARTITION BY domain, employer) AS own_postings,
           count(DISTINCT employer) OVER (PARTITION BY domain) AS voters
    FROM (${parts/labelled_postings})
    WHERE employer IS NOT NULL
)
SELECT domain, skill, sum(n)::BIGINT AS mention_count, count(*) AS employers,
       max(n) / sum(n) AS top_employer_share, sum(n / own_postings) / voters AS weighted_share
FROM (SELECT * EXCLUDE (skills), count(*) AS n FROM hires, unnest(skills) listed(skill) GROUP BY ALL)
GROUP BY domain, skill, voters
