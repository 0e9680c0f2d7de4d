SELECT domain, posting_count,
       row_number() OVER (ORDER BY place NULLS LAST, posting_count DESC, domain)::INTEGER AS "position"
FROM (${serve_domain_summary}) LEFT JOIN (${parts/displayed_domains}) ON label = domain
