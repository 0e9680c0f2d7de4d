WITH to_fold AS (${dedup_postings})
FROM (${parts/folded})
