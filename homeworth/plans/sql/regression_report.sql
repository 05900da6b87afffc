SELECT run_name, count(*) AS n, sqrt(avg(e * e)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
       avg(e) AS me, avg(abs(e)) AS mae, avg(ape) AS mape, median(e) AS median_error, median(abs(e)) AS median_ae,
       median(ape) AS median_ape, 100 * avg((ape <= 5)::INT) AS within_5, 100 * avg((ape <= 10)::INT) AS within_10,
       100 * avg((ape <= 25)::INT) AS within_25, stddev_pop(e) AS error_std,
       quantile_cont(e, 0.025) AS interval_low, quantile_cont(e, 0.975) AS interval_high
FROM $usable_valuations GROUP BY run_name
