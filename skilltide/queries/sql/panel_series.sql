SELECT taxonomy, label, unnest(skills) AS skill, unnest(mention_counts) AS mention_count,
       generate_subscripts(skills, 1)::INTEGER AS "position"
FROM (${dashboard_panels})
