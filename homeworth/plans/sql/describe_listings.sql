SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.97) AS p97,
       quantile_cont(x, 0.995) AS p995, max(x) AS max_value
FROM $listing_numbers GROUP BY column_name
