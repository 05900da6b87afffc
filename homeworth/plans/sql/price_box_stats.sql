WITH measures AS (
    UNPIVOT (SELECT price, unitprice FROM listings) ON price, unitprice INTO NAME column_name VALUE x
), boxes AS (
    SELECT column_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3
    FROM measures GROUP BY ALL
), judged AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measures JOIN boxes USING (column_name)
)
SELECT column_name, n, q1, q2, q3, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM judged GROUP BY ALL
