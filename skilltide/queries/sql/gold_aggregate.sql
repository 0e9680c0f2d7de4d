SELECT gold_table, label, skill, category, n FROM (${parts/gold})
