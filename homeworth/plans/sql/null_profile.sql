SELECT column_name, count(*) - count(cell) AS n_null, 100 * n_null / count(*) AS null_percent
FROM $listing_cells GROUP BY column_name HAVING n_null > 0
