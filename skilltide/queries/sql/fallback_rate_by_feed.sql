SELECT source, count(*) AS postings,
       count(*) FILTER (domain = 'other/uncategorized') AS no_domain,
       count(*) FILTER (broad_field = 'Other') AS no_field,
       count(*) FILTER (domain = 'other/uncategorized' AND broad_field = 'Other') AS no_label,
       no_domain / postings AS no_domain_share,
       no_label / postings AS no_label_share
FROM (${postings_dim})
GROUP BY source
