SELECT run_name, count(*) AS n, avg(-e) AS me, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       avg(-100 * e / actual) AS mpe, avg(ape) AS mape, stddev_pop(e) AS error_std_pop,
       stddev_samp(e) AS error_std_sample,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2
FROM $usable_valuations GROUP BY run_name
