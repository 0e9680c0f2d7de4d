-- Given contents and dictionary: the tagged rows, each with its labels and the deciding stages.
WITH tagged AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM (${parts/tagged})),
decisions AS (FROM (${parts/rule_hits}) WHERE hit_no = 1)
SELECT tagged.*,
       coalesce(d.label, 'other/uncategorized') AS domain,
       coalesce(d.stage, 'fallback') AS domain_stage,
       coalesce(f.label, 'Other') AS broad_field,
       coalesce(f.stage, 'fallback') AS field_stage
FROM tagged
LEFT JOIN decisions d ON d.row_no = tagged.row_no AND d.taxonomy = 'domain'
LEFT JOIN decisions f ON f.row_no = tagged.row_no AND f.taxonomy = 'broad_field'
