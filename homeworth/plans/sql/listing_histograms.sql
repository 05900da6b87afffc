WITH counts AS (SELECT column_name, a, r, bin_no, count(*) AS n FROM $binned_main_variables GROUP BY ALL),
bins AS (SELECT DISTINCT column_name, a, r, unnest(range(if(r = 0, 1, 30)))::INT AS bin_no FROM counts)
SELECT column_name, bin_no, a + bin_no * r / 30 AS lo, a + (bin_no + 1) * r / 30 AS hi, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (column_name, a, r, bin_no)
