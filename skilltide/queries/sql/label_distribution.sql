SELECT taxonomy, label, n,
       row_number() OVER (PARTITION BY taxonomy ORDER BY n DESC, label)::INTEGER AS "position"
FROM (${parts/gold})
WHERE skill IS NULL
