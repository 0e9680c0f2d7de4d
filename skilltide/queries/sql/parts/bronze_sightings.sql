-- Every Bronze row, with both its raw and its typed values.
WITH records AS (${parts/bronze_records})
FROM (${parts/typed_records})
