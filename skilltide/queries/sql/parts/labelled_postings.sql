WITH contents AS (${parts/folded_postings}), dictionary AS (FROM skill_rules)
FROM (${parts/labelled})
