WITH numbers AS (
    SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM $listing_numbers
), moments AS (
    SELECT column_name, count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean_value, median(x) AS median_value,
           CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
           CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis
    FROM numbers GROUP BY ALL
), tallies AS (
    SELECT column_name, if(column_name IN (SELECT column_name FROM moments), 'number', 'text') AS kind, cell,
           count(*) AS n
    FROM $listing_cells GROUP BY column_name, cell
), counts AS (
    SELECT column_name, kind, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null, count(cell) AS n_distinct,
           first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL AND kind = 'text') AS top_text,
           first(cell ORDER BY n DESC, TRY_CAST(cell AS DOUBLE)) FILTER (cell IS NOT NULL AND kind = 'number')::DOUBLE
               AS top_number,
           coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM tallies GROUP BY ALL
)
SELECT counts.*, n_distinct = 1 AS is_constant, top_count = 1 AS is_unique, moments.* EXCLUDE (column_name)
FROM counts LEFT JOIN moments USING (column_name)
