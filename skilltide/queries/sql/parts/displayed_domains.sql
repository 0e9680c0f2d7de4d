SELECT unnest(labels) AS label, generate_subscripts(labels, 1) AS place
FROM (
    SELECT ['data engineer', 'data analyst', 'frontend', 'backend', 'full-stack', 'mobile'] AS labels
)
