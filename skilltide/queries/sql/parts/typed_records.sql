-- Given records(raw_tags, raw_time, ...): adds tags and posted_at.
SELECT *,
       CASE WHEN json_type(try_cast(raw_tags AS JSON)) = 'ARRAY'
            THEN json_extract_string(raw_tags, '$[*]') END AS tags,
       CASE WHEN regexp_full_match(raw_time, ' *[+-]?[0-9]+ *')
                 AND try_cast(raw_time AS BIGINT) BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(try_cast(raw_time AS BIGINT) * 1000000) END AS posted_at
FROM records
