-- The labelled postings under the dictionary with its drafts adopted.
WITH contents AS (${dedup_postings}),
dictionary AS (FROM skill_drafts UNION ALL FROM skill_rules ANTI JOIN skill_drafts USING (skill))
FROM (${parts/labelled})
