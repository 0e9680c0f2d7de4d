WITH RECURSIVE postings AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY first_seen_ingestion_date, source, job_id) AS node
    FROM (${parts/folded_postings})
),
links AS MATERIALIZED (
    SELECT a.node, b.node AS neighbour
    FROM postings a JOIN postings b USING (url)
    WHERE NOT regexp_full_match(url, '[\t-\r\x{85}\pZ]*')
    UNION
    SELECT a.node, b.node FROM postings a JOIN postings b USING (employer, job_title, place)
),
reachable AS (
    SELECT node AS origin, node FROM postings
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (node)
),
vacancies AS (SELECT origin, min(node) AS earliest, count(*) AS n FROM reachable GROUP BY origin)
SELECT p.source, p.job_id, v.source AS vacancy_source, v.job_id AS vacancy_job_id, n AS vacancy_size
FROM vacancies JOIN postings p ON p.node = origin JOIN postings v ON v.node = earliest
