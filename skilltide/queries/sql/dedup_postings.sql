WITH sightings AS (${union_feeds})
FROM (${parts/postings})
