SELECT broad_field, skill, category, count(*) AS mention_count
FROM (${labelled_skill_facts})
GROUP BY ALL
