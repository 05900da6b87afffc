SELECT run_name, count(*) AS n, count(*) FILTER (e < 0) AS n_over, count(*) FILTER (e > 0) AS n_under,
       avg(100 * greatest(-e, 0) / actual) AS over_ape, avg(100 * greatest(e, 0) / actual) AS under_ape,
       avg(ape) / 2 AS mean_of_both
FROM $usable_valuations GROUP BY run_name
