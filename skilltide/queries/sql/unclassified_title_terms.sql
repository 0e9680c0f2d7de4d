WITH titles AS (
    SELECT title, regexp_extract_all(lower(title_text), '[\pL\pN_]+') AS words
    FROM (${parts/labelled_postings})
    WHERE domain = 'other/uncategorized' AND broad_field = 'Other'
),
title_terms AS (
    SELECT title, unnest(list_distinct(
        [word FOR word IN words IF length(word) >= 3]
        || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))
            IF length(words[i]) >= 3 AND length(words[i + 1]) >= 3]
    )) AS term
    FROM titles
)
SELECT term, count(*) AS postings, min(title) AS example_title,
       row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS "position"
FROM title_terms
GROUP BY term
QUALIFY "position" <= 200
