WITH texts AS (
    SELECT source, job_id, employer, first_seen_ingestion_date,
           regexp_replace(unnest(tags), '[\x{AD}\x{200B}-\x{200D}]', '', 'g') AS text
    FROM (${parts/folded_postings})
),
dictionary AS (FROM skill_rules),
known AS (
    WITH terms AS (SELECT term FROM label_rules WHERE kind = 'text')
    SELECT text FROM (${parts/term_occurrences})
    UNION
    SELECT text FROM (${parts/skill_evidence})
)
SELECT trim(regexp_replace(lower(text), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS tag,
       count(DISTINCT (source, job_id)) AS postings, count(DISTINCT employer) AS employers,
       min(first_seen_ingestion_date) AS first_day
FROM texts ANTI JOIN known USING (text)
WHERE tag != ''
GROUP BY tag
HAVING employers >= 3
