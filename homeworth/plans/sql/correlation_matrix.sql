WITH positions AS (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE listings)),
numbers AS (SELECT * FROM $listing_numbers JOIN positions USING (column_name)),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.position < b.position
)
SELECT column_a, column_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
       coalesce(abs(r) > 0.8, false) AS is_high
FROM pairs GROUP BY column_a, column_b
