SELECT source, skill,
       count(*) FILTER (remote) AS remote_postings,
       count(*) FILTER (NOT remote) AS onsite_postings,
       count(*) FILTER (remote IS NULL) AS unknown_postings,
       remote_postings / nullif(remote_postings + onsite_postings, 0) AS remote_share
FROM (${parts/tagged_postings}), unnest(skills) listed(skill)
GROUP BY source, skill
