FROM (${dedup_postings})
