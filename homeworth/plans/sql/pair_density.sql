WITH binned AS (SELECT * FROM $binned_main_variables)
SELECT p.column_name AS column_a, q.column_name AS column_b, p.bin_no AS bin_a, q.bin_no AS bin_b, count(*) AS n
FROM binned p JOIN binned q ON p.row_id = q.row_id AND p.column_name < q.column_name GROUP BY ALL
