WITH homes AS (
    SELECT *, median(bathnumber / constructedarea) FILTER (bathnumber > 0) OVER () AS r FROM listings
    WHERE constructedarea > 0
), estimates AS (
    SELECT *, CASE WHEN r IS NOT NULL THEN round_even(greatest(r * constructedarea, 1), 0) END AS estimate FROM homes
)
SELECT max(r) AS ratio, count(*) FILTER (bathnumber > 0) AS n_known, count(*) FILTER (bathnumber = 0) AS n_imputed,
       avg(100 * abs(bathnumber - estimate) / nullif(bathnumber, 0)) FILTER (bathnumber > 0) AS mape,
       avg(estimate) FILTER (bathnumber = 0) AS mean_imputed
FROM estimates
