SELECT run_name, count(*) AS n, CASE WHEN min(e) < max(e) THEN regr_slope(predicted, -e) END AS slope,
       CASE WHEN min(e) < max(e) THEN regr_intercept(predicted, -e) END AS intercept,
       CASE WHEN min(e) < max(e) AND min(predicted) < max(predicted) THEN corr(predicted, e) ** 2 END AS r2
FROM $usable_valuations GROUP BY run_name
