SELECT label AS broad_field, skill, mention_count, "position"
FROM (${serve_skill_demand})
WHERE taxonomy = 'broad_field' AND "position" <= 10
