WITH sightings AS (${union_feeds}),
contents AS (
    FROM (${parts/ordered_sightings})
    QUALIFY sighting_no IN (1, max(sighting_no) OVER (PARTITION BY source, job_id))
),
dictionary AS (FROM skill_rules),
ends AS (${parts/labelled})
SELECT source, job_id, a.domain AS first_domain, z.domain AS last_domain,
       a.broad_field AS first_field, z.broad_field AS last_field,
       list_sort([s FOR s IN z.skills IF NOT list_contains(a.skills, s)]) AS skills_added,
       list_sort([s FOR s IN a.skills IF NOT list_contains(z.skills, s)]) AS skills_removed
FROM ends a JOIN ends z USING (source, job_id)
WHERE a.sighting_no < z.sighting_no
  AND (a.domain != z.domain OR a.broad_field != z.broad_field OR a.skills != z.skills)
