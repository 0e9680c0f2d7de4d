WITH gold AS (FROM (${parts/gold}) WHERE displayed)
SELECT taxonomy, label, demand.skill, demand.n AS mention_count, sizes.n AS posting_count,
       demand.n / sizes.n AS "share",
       row_number() OVER (PARTITION BY taxonomy, label ORDER BY demand.n DESC, demand.skill)::INTEGER
           AS "position"
FROM gold demand JOIN gold sizes USING (taxonomy, label)
WHERE demand.skill IS NOT NULL AND sizes.skill IS NULL
