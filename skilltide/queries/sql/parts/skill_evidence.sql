-- Given texts(text) and dictionary: each skill that a text shows, and whether by its guarded term.
WITH terms AS (SELECT skill, unnest(terms) AS term FROM dictionary),
clean AS (
    SELECT DISTINCT text, skill, needs_any
    FROM (${parts/guarded_occurrences}) JOIN dictionary USING (skill)
    WHERE clean
),
independent AS (
    SELECT text, skill, false AS guarded FROM (${parts/term_occurrences}) JOIN terms USING (term)
    UNION
    SELECT text, skill, true FROM clean WHERE len(needs_any) = 0
)
FROM independent
UNION
SELECT text, clean.skill, true
FROM clean JOIN independent USING (text)
WHERE list_contains(needs_any, independent.skill)
