FROM (
    SELECT pull_id, source, page, pulled_at,
           generate_subscripts(elements, 1)::INTEGER AS element_no, unnest(elements) AS element
    FROM (${parts/pages})
    WHERE counted
)
WHERE json_type(element) = 'OBJECT' AND (source = 'arbeitnow' OR json_exists(element, 'id'))
