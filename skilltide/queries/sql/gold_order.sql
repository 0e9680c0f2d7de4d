SELECT taxonomy, label, skill, n,
       if(skill IS NULL,
          row_number() OVER (PARTITION BY gold_table ORDER BY n DESC, label),
          row_number() OVER (PARTITION BY gold_table ORDER BY label, n DESC, skill)
       )::INTEGER AS "position"
FROM (${parts/gold})
