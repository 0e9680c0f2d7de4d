WITH levels(priority, seniority, level_terms) AS (VALUES
    (1, 'student', ['|intern|', '|internship|', '|apprentice|', '|working student|', '|azubi|',
                    '|praktik', '|werkstudent', '|auszubildende']),
    (2, 'lead', ['|lead|', '|principal|', '|head of|', '|director|', '|teamleiter|',
                 '|teamleiterin|', '|teamleitung|']),
    (3, 'senior', ['|senior|', '|sr|']),
    (4, 'junior', ['|junior|', '|jr|', '|trainee|', '|graduate|', '|entry~level|', '|entry-level|',
                   '|berufseinsteiger|'])
),
postings AS MATERIALIZED (${parts/tagged_postings}),
terms AS (SELECT priority, seniority, unnest(level_terms) AS term FROM levels),
texts AS (SELECT title_text AS text FROM postings UNION SELECT tag_text FROM postings),
hits AS (
    SELECT text, arg_min(seniority, priority) AS seniority
    FROM (${parts/term_occurrences}) JOIN terms USING (term)
    GROUP BY text
),
levelled AS (
    SELECT coalesce(by_title.seniority, by_tags.seniority, 'unspecified') AS career_level, skills,
           count(*) OVER (PARTITION BY career_level) AS at_level, count(*) OVER () AS total
    FROM postings
    LEFT JOIN hits by_title ON by_title.text = title_text
    LEFT JOIN hits by_tags ON by_tags.text = tag_text
)
SELECT career_level AS seniority, skill, count(*) AS mention_count, count(*) / at_level AS "share",
       "share" / (sum(count(*)) OVER (PARTITION BY skill) / total) AS lift
FROM levelled, unnest(skills) listed(skill)
GROUP BY career_level, skill, at_level, total
