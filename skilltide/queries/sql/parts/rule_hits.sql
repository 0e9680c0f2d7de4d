-- Given tagged(row_no, ...): each label rule that hits a row; hit 1 of a taxonomy decides.
WITH terms AS (SELECT term FROM label_rules WHERE kind = 'text'),
texts AS (SELECT title_text AS text FROM tagged UNION SELECT tag_text FROM tagged),
occurring AS (SELECT DISTINCT text, term FROM (${parts/term_occurrences})),
evidence AS (
    SELECT row_no, 1 AS stage_no, 'title' AS stage, 'text' AS kind, term
    FROM tagged JOIN occurring ON text = title_text
    UNION ALL
    SELECT row_no, 2, 'skill', 'skill', unnest(skills) FROM tagged
    UNION ALL
    SELECT row_no, 3, 'tags', 'text', term FROM tagged JOIN occurring ON text = tag_text
)
SELECT row_no, taxonomy, stage, rule_id, label,
       row_number() OVER (PARTITION BY row_no, taxonomy ORDER BY stage_no, priority, rule_id) AS hit_no
FROM evidence JOIN label_rules USING (kind, term)
