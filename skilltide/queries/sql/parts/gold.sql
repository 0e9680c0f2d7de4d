WITH labelled AS (${parts/labelled_postings})
FROM (${parts/counts})
