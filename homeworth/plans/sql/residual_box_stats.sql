WITH boxes AS (
    SELECT *, quantile_cont(e, 0.25) OVER w AS q1, median(e) OVER w AS q2, quantile_cont(e, 0.75) OVER w AS q3,
           e BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM $residual_subsets WINDOW w AS (PARTITION BY run_name, subset_name)
)
SELECT run_name, subset_name, count(*) AS n, q1, q2, q3, min(e) FILTER (inside) AS whisker_low,
       max(e) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxes GROUP BY ALL
