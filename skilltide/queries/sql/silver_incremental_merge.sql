SELECT source, job_id, m.title, m.first_seen_ingestion_date, m.last_seen_ingestion_date,
       m.times_seen, domain, broad_field, list_sort(skills) AS skills,
       CASE WHEN b.times_seen IS NULL THEN 'inserted'
            WHEN (m.title, m.company, m.location, m.url, m.description, m.tags, m.remote, m.posted_at)
                 IS DISTINCT FROM
                 (b.title, b.company, b.location, b.url, b.description, b.tags, b.remote, b.posted_at)
                THEN 'replaced'
            WHEN m.times_seen != b.times_seen THEN 'extended'
            ELSE 'unchanged' END AS change
FROM (${parts/labelled_postings}) m LEFT JOIN (${parts/base_postings}) b USING (source, job_id)
