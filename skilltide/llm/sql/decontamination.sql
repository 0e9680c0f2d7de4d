WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i + 1:i + 10], ' ')
    )) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, width, unnest(range(len(words))) AS place, unnest(list_transform(
        range(len(words)), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS phrase
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase, width)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
