SELECT taxonomy, label, count(*) AS postings, sum(lifetime) / count(*) AS mean_days,
       list_sort(list(lifetime))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(lifetime))[(count(*) * 9 + 9) // 10] AS p90_days,
       max(lifetime) AS max_days, sum(times_seen) / count(*) AS mean_times_seen
FROM (
    SELECT unnest(['domain', 'broad_field']) AS taxonomy, unnest([domain, broad_field]) AS label,
           (last_seen_ingestion_date - first_seen_ingestion_date + 1)::INTEGER AS lifetime, times_seen
    FROM (${parts/labelled_postings})
)
GROUP BY taxonomy, label
