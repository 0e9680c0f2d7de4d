SELECT skill, count(*) AS mention_count,
       count(DISTINCT (vacancy_source, vacancy_job_id)) AS vacancies,
       mention_count / vacancies AS inflation
FROM (${posting_skills}) JOIN (${vacancy_groups}) USING (source, job_id)
GROUP BY skill
