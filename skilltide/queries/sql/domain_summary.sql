SELECT domain, count(*) AS posting_count FROM (${postings_dim}) GROUP BY domain
