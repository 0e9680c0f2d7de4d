-- Given contents(title, description, tags, ...): adds description_clean and the searched texts.
WITH entities AS (${parts/html_entities}),
pieces AS (
    SELECT description, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (
        SELECT DISTINCT description,
               string_split(trim(regexp_replace(description, '<[^>]+>', ' ', 'g'), ' '), '&') AS parts
        FROM contents
    )
),
named AS (
    SELECT piece, arg_max(characters || substr(piece, length(name) + 1), length(name)) AS decoded
    FROM (SELECT DISTINCT piece FROM pieces) CROSS JOIN range(2, 34) lengths(n)
    JOIN entities ON name = left(piece, n)
    GROUP BY piece
),
numbers AS (
    SELECT DISTINCT piece,
           regexp_extract(piece, '^#(?:[0-9]+|[xX][0-9a-fA-F]+);?') AS entity,
           try_cast('0' || lower(trim(entity, '#;')) AS INTEGER) AS code
    FROM pieces
    WHERE entity != ''
),
numbered AS (
    SELECT piece,
           CASE WHEN code IS NULL OR code NOT BETWEEN 1 AND 1114111 OR code BETWEEN 55296 AND 57343
                THEN chr(65533)
                -- These codes are read as Windows-1252; a space marks one that it leaves undefined.
                WHEN code BETWEEN 128 AND 159
                THEN replace(substr('€ ‚ƒ„…†‡ˆ‰Š‹Œ Ž  ‘’“”•–—˜™š›œ žŸ', code - 127, 1), ' ', chr(code))
                WHEN code < 32 AND code NOT IN (9, 10, 12, 13) OR code = 127
                     OR code BETWEEN 64976 AND 65007 OR code & 65534 = 65534
                THEN ''
                ELSE chr(code)
           END || substr(piece, length(entity) + 1) AS decoded
    FROM numbers
),
descriptions AS (
    SELECT description,
           string_agg(
               if(piece_no = 1, piece, coalesce(numbered.decoded, named.decoded, '&' || piece)),
               '' ORDER BY piece_no
           ) AS description_clean
    FROM pieces LEFT JOIN named USING (piece) LEFT JOIN numbered USING (piece)
    GROUP BY description
),
joined AS (
    SELECT *,
           CASE WHEN tags IS NOT NULL THEN coalesce(list_aggr(tags, 'string_agg', ' '), '') END
               AS all_tags,
           chr(173) || chr(8203) || chr(8204) || chr(8205) AS invisible
    FROM contents LEFT JOIN descriptions USING (description)
)
SELECT * EXCLUDE (all_tags, invisible),
       translate(concat_ws(' ', title, description_clean, all_tags), invisible, '') AS matching_text,
       translate(concat_ws(' ', title, description_clean), invisible, '') AS prose_text,
       translate(coalesce(title, ''), invisible, '') AS title_text,
       translate(coalesce(all_tags, ''), invisible, '') AS tag_text
FROM joined
