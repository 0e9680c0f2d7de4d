WITH placed AS (
    SELECT place, skills, count(*) OVER (PARTITION BY place) AS posting_count, count(*) OVER () AS total
    FROM (${parts/tagged_postings})
    WHERE place IS NOT NULL
)
SELECT place, skill, count(*) AS mention_count, posting_count,
       (mention_count / posting_count) / (sum(mention_count) OVER (PARTITION BY skill) / total)
           AS location_quotient,
       row_number() OVER (PARTITION BY place ORDER BY mention_count DESC, skill)::INTEGER AS "position"
FROM placed, unnest(skills) listed(skill)
GROUP BY place, skill, posting_count, total
QUALIFY "position" <= 5
