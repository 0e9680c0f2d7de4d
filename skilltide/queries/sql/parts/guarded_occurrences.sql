-- Given texts(text) and dictionary: each occurrence of an ambiguous term, and whether it is clean.
WITH occurrences AS (
    WITH terms AS (SELECT guarded_term AS term FROM dictionary)
    SELECT found.* EXCLUDE (term), skill
    FROM (${parts/term_occurrences}) found JOIN dictionary ON term = guarded_term
),
guards AS (
    WITH terms AS (
        SELECT skill, true AS precedes, unnest(not_after) AS term FROM dictionary
        UNION ALL
        SELECT skill, false, unnest(not_before) FROM dictionary
    )
    SELECT skill, precedes, pattern,
           if(starts_word, '(?:^|[^\pL\pN_])', '') AS word_start,
           if(ends_word, '(?:$|[^\pL\pN_])', '') AS word_end
    FROM terms JOIN (${parts/term_patterns}) USING (term)
)
SELECT text, skill, start,
       NOT bool_or(
           CASE WHEN precedes AND regexp_matches(text_before, pattern || '$')
                THEN regexp_matches(text_before, word_start || pattern || '$')
                WHEN NOT precedes AND regexp_matches(text_after, '^' || pattern)
                THEN regexp_matches(text_after, '^' || pattern || word_end)
                ELSE false END
       ) AS clean
FROM occurrences LEFT JOIN guards USING (skill)
GROUP BY text, skill, start
