WITH hires AS (FROM (${parts/labelled_postings}) WHERE employer IS NOT NULL),
fields AS (
    SELECT employer, first(broad_field ORDER BY n DESC, broad_field) AS main_field
    FROM (SELECT employer, broad_field, count(*) AS n FROM hires GROUP BY ALL)
    WHERE broad_field != 'Other'
    GROUP BY employer
),
wanted AS (
    SELECT employer, list(skill ORDER BY n DESC, skill)[:5] AS leaders
    FROM (SELECT employer, skill, count(*) AS n FROM hires, unnest(skills) listed(skill) GROUP BY ALL)
    GROUP BY employer
)
SELECT employer, count(*) AS postings, count(DISTINCT source) AS feeds,
       min(first_seen_ingestion_date) AS first_day, max(last_seen_ingestion_date) AS last_day,
       count(*) FILTER (domain != 'other/uncategorized') AS technical_postings,
       main_field, coalesce(leaders, []) AS top_skills
FROM hires LEFT JOIN fields USING (employer) LEFT JOIN wanted USING (employer)
GROUP BY ALL
