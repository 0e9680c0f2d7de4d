SELECT broad_field, count(*) AS posting_count FROM (${postings_dim}) GROUP BY broad_field
