WITH contents AS (${parts/folded_postings})
FROM (${parts/cleaned})
