FROM (${daily_refresh})
