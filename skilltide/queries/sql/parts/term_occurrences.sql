-- Given texts(text) and terms(term), none opening with a wildcard: where each occurrence starts,
-- with the text before and after it.
WITH candidates AS (
    SELECT *, string_split(if(exact_case, text, lowered), opening)[:-2] AS gaps
    FROM (SELECT DISTINCT text, lower(text) AS lowered FROM texts)
    JOIN (${parts/term_patterns}) ON contains(if(exact_case, text, lowered), opening)
),
places AS (
    SELECT text, term, pattern, starts_word, ends_word,
           (sum(length(gap)) OVER (PARTITION BY text, term ORDER BY gap_no)
            + (gap_no - 1) * length(opening) + 1)::INTEGER AS start
    FROM (SELECT *, unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS gap_no FROM candidates)
),
matches AS MATERIALIZED (
    SELECT *, regexp_extract(substr(text, start), '^' || pattern) AS found FROM places
)
SELECT text, term, start,
       left(text, start - 1) AS text_before,
       substr(text, start + length(found)) AS text_after
FROM matches
WHERE found != ''
  AND NOT (starts_word AND regexp_matches(right(text_before, 1), '[\pL\pN_]'))
  AND NOT (ends_word AND regexp_matches(left(text_after, 1), '[\pL\pN_]'))
