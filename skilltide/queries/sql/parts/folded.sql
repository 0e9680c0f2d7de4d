-- Given to_fold(title, company, location, ...): adds the folded job_title, employer and place.
SELECT * EXCLUDE (folded), folded[1] AS job_title, folded[2] AS employer, folded[3] AS place
FROM (
    SELECT *,
           [nullif(trim(regexp_replace(lower(part), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '')
            FOR part IN [title, company, location]] AS folded
    FROM to_fold
)
