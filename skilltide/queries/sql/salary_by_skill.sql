WITH ranges AS (
    SELECT 'remoteok' AS source, id AS job_id, ingestion_date, _bronze_ingested_at,
           try_cast(regexp_extract(salary_min, '^[0-9]+$') AS BIGINT) AS low,
           try_cast(regexp_extract(salary_max, '^[0-9]+$') AS BIGINT) AS high
    FROM bronze_remoteok
),
salaries AS (
    SELECT source, job_id, (low::HUGEINT + high) / 2 AS salary
    FROM ranges
    WHERE low BETWEEN 1 AND high
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY ingestion_date, _bronze_ingested_at, salary
    ) = 1
)
SELECT skill, count(*) AS postings,
       list_sort(list(salary))[(count(*) + 3) // 4] AS lower_quartile,
       list_sort(list(salary))[(count(*) + 1) // 2] AS median_salary,
       list_sort(list(salary))[(count(*) * 3 + 3) // 4] AS upper_quartile
FROM salaries JOIN (${posting_skills}) USING (source, job_id)
GROUP BY skill
