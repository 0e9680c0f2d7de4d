FROM (${skill_demand_by_domain})
