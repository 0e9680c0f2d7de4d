WITH verdicts AS (
    FROM (
        SELECT source, job_id, reviewed_at, review_id,
               unnest(['domain', 'broad_field']) AS taxonomy, unnest([domain, broad_field]) AS verdict
        FROM posting_reviews
    )
    WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, job_id, taxonomy ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
),
judged AS (
    SELECT taxonomy, verdict, if(taxonomy = 'domain', domain, broad_field) AS ruled
    FROM verdicts JOIN (${postings_dim}) USING (source, job_id)
)
SELECT taxonomy, label,
       count(*) FILTER (verdict = label) AS reviewed,
       count(*) FILTER (ruled = label) AS predicted,
       count(*) FILTER (verdict = label AND ruled = label) AS agreed,
       agreed / nullif(predicted, 0) AS "precision",
       agreed / nullif(reviewed, 0) AS recall
FROM (SELECT DISTINCT taxonomy, unnest([verdict, ruled]) AS label FROM judged)
JOIN judged USING (taxonomy)
GROUP BY taxonomy, label
