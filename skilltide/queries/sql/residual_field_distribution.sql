SELECT broad_field, count(*) AS n,
       row_number() OVER (ORDER BY n DESC, broad_field)::INTEGER AS "position"
FROM (${postings_dim})
WHERE domain = 'other/uncategorized'
GROUP BY broad_field
