FROM (${top_skills_by_domain}) WHERE "position" <= 5
