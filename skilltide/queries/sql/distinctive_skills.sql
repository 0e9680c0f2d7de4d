WITH gold AS (${parts/gold}),
market AS (SELECT skill, sum(n) AS n FROM gold WHERE taxonomy = 'domain' GROUP BY skill)
SELECT taxonomy, label, demand.skill, demand.n AS mention_count,
       (demand.n / sizes.n) / (market.n / (SELECT n FROM market WHERE skill IS NULL)) AS lift,
       row_number() OVER (
           PARTITION BY taxonomy, label ORDER BY demand.n / market.n DESC, demand.n DESC, demand.skill
       )::INTEGER AS "position"
FROM gold demand JOIN gold sizes USING (taxonomy, label) JOIN market ON market.skill = demand.skill
WHERE demand.displayed AND demand.n >= 5 AND sizes.skill IS NULL
QUALIFY "position" <= 10
