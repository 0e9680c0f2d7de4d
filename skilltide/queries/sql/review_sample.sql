SELECT source, job_id, domain, title,
       row_number() OVER (PARTITION BY source, domain ORDER BY sha256(source || ':' || job_id))::INTEGER
           AS "position",
       count(*) OVER (PARTITION BY source, domain) AS stratum_size
FROM (${parts/labelled_postings}) ANTI JOIN posting_reviews USING (source, job_id)
QUALIFY "position" <= 25
