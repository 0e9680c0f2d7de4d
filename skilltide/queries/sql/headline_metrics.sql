SELECT count(*) AS total_postings,
       (SELECT count(*) FROM skill_rules) AS skill_count,
       (SELECT count(*) FROM (${parts/displayed_domains})) AS domain_count,
       count(DISTINCT nullif(broad_field, 'Other')) AS field_count,
       count(nullif(broad_field, 'Other')) AS field_total_postings
FROM (${postings_dim})
