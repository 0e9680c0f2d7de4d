SELECT * EXCLUDE (first_seen_ingestion_date, last_seen_ingestion_date, times_seen)
FROM (${dedup_postings})
