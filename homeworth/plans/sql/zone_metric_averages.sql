WITH sets AS (SELECT *, unnest(['all', 'supported']) AS zone_set, unnest([true, n_train >= 100]) AS belongs
    FROM $zone_error_report)
SELECT run_name, zone_set, count(*) FILTER (belongs) AS n_zones, avg(n_train) FILTER (belongs) AS mean_n_train,
       avg(mape) FILTER (belongs) AS mean_mape, avg(rmse) FILTER (belongs) AS mean_rmse,
       avg(r2) FILTER (belongs) AS mean_r2
FROM sets GROUP BY ALL
