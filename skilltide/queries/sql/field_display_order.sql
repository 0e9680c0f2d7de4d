SELECT *, row_number() OVER (ORDER BY posting_count DESC, broad_field)::INTEGER AS "position"
FROM (${serve_field_summary})
