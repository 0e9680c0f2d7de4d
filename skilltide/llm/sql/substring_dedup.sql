WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc_id, len(parts) AS n_words, unnest(parts) AS word, unnest(range(len(parts))) AS place
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS ahead
    FROM words
), repeated AS (
    SELECT ahead, true AS recurs FROM windows GROUP BY ahead HAVING count(ahead) > 1
), judged AS (
    SELECT doc_id, word, place, count(recurs) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) > 0 AS removed
    FROM windows LEFT JOIN repeated USING (ahead)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
