SELECT column_name AS flag_name, x::INT AS flag_value, count(*) AS n_rows,
       round_even(100 * count(*) / (SELECT count(*) FROM listings), 0)::INT AS percent_of_all
FROM $listing_numbers WHERE regexp_matches(column_name, '^(has|is)') AND x IS NOT NULL GROUP BY column_name, x
