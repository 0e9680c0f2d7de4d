SELECT domain, skill, mention_count
FROM (${skill_demand_by_domain})
WHERE domain != 'other/uncategorized'
