SELECT label AS domain, skill, mention_count, "position"
FROM (${serve_skill_demand})
WHERE taxonomy = 'domain' AND "position" <= 10
