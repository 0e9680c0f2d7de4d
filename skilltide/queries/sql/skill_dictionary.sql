SELECT skill, category FROM skill_rules
