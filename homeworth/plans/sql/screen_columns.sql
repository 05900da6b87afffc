SELECT column_name, count(cell) < count(*) AS has_null, count(DISTINCT cell) = 1 AS is_constant,
       regexp_matches(column_name, '^(has|is)') AND count(DISTINCT cell) + has_null::INT = 2 AS is_categorical
FROM $listing_cells WHERE row_id % 5 <> 0 GROUP BY column_name
