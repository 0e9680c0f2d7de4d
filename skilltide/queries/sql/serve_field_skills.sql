SELECT broad_field, skill, mention_count
FROM (${skill_demand_by_broad_field})
WHERE broad_field != 'Other'
