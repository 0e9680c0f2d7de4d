WITH lines AS (
    SELECT source, pulled_at::DATE AS ingestion_date, element::VARCHAR AS line
    FROM (${parts/response_records})
),
gold AS (${parts/refreshed_gold})
FROM (${parts/panels})
