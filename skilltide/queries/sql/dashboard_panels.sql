WITH gold AS (${parts/gold})
FROM (${parts/panels})
