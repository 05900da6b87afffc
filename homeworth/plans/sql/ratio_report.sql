SELECT run_name, count(*) AS n, 100 * avg(abs(e)) / avg(actual) AS wape, median(abs(e)) AS median_ae,
       100 * median_ae / median(actual) AS median_ae_ratio, 100 * avg((ape < 5)::INT) AS under_5,
       100 * avg((ape < 10)::INT) AS under_10, 100 * avg((ape < 25)::INT) AS under_25,
       stddev_samp(predicted) AS prediction_std, avg(predicted) - 1.95 * prediction_std AS prediction_low,
       avg(predicted) + 1.95 * prediction_std AS prediction_high, stddev_samp(100 * e / actual) AS pct_error_std
FROM $usable_valuations GROUP BY run_name
