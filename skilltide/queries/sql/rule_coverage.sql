WITH tagged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (${parts/tagged_postings})
)
SELECT rule_id, taxonomy, label,
       count(*) FILTER (stage = 'title') AS title_hits,
       count(*) FILTER (stage = 'skill') AS skill_hits,
       count(*) FILTER (stage = 'tags') AS tag_hits,
       count(*) FILTER (hit_no = 1) AS decided
FROM label_rules LEFT JOIN (${parts/rule_hits}) USING (rule_id, taxonomy, label)
GROUP BY ALL
