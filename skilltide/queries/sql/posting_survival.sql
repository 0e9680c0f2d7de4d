WITH postings AS (
    SELECT domain, (last_seen_ingestion_date - first_seen_ingestion_date + 1)::INTEGER AS lifetime,
           max(last_seen_ingestion_date) OVER (PARTITION BY source) - last_seen_ingestion_date > 3
               AS is_closed
    FROM (${parts/labelled_postings})
)
SELECT domain, "days",
       count(*) FILTER (lifetime >= "days") AS at_risk,
       count(*) FILTER (lifetime = "days" AND is_closed) AS closed,
       product(1 - closed / at_risk) OVER (PARTITION BY domain ORDER BY "days") AS survival
FROM (SELECT DISTINCT domain, lifetime AS "days" FROM postings) JOIN postings USING (domain)
GROUP BY domain, "days"
