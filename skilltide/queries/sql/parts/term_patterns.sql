-- Given terms(term): each term's marks, the literal text it opens with, and a pattern for its body.
SELECT DISTINCT term,
       starts_with(term, '=') AS exact_case,
       regexp_matches(term, '^=?\|') AS starts_word,
       regexp_matches(term, '.\|$') AS ends_word,
       regexp_replace(regexp_replace(term, '^=?\|?', ''), '\|$', '') AS body,
       regexp_extract(if(exact_case, body, lower(body)), '^[^~%@]*') AS opening,
       if(exact_case, '(?:', '(?i:')
           || replace(replace(replace(regexp_escape(body),
                  '\~', '[\t-\r\x{85}\pZ]?'), '\%', '[\t-\r\x{85}\pZ]+'), '\@', '\p{Nd}')
           || ')' AS pattern
FROM terms
WHERE term IS NOT NULL
