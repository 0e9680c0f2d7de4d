SELECT first(source ORDER BY source, job_id) AS source,
       first(job_id ORDER BY source, job_id) AS job_id,
       employer, count(*) AS postings, count(DISTINCT job_title) AS titles,
       list_sort(list_reduce(list(skills), lambda a, b: list_intersect(a, b))) AS shared_skills
FROM (
    SELECT *, trim(regexp_replace(lower(description_clean), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS wording
    FROM (${parts/tagged_postings})
)
WHERE employer IS NOT NULL AND wording != ''
GROUP BY employer, wording
HAVING count(*) >= 5
