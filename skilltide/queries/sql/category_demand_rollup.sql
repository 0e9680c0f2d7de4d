SELECT coalesce(facts.domain, '(all)') AS domain, coalesce(facts.category, '(all)') AS category,
       count(*) AS mentions, count(DISTINCT (source, job_id)) AS postings,
       count(DISTINCT skill) AS skills
FROM (${labelled_skill_facts}) facts
GROUP BY CUBE (facts.domain, facts.category)
HAVING mentions > 0
