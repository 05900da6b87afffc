WITH scores AS (
    SELECT run_name, locationname, count(*) AS n_test, avg(abs(e) / actual) AS mape, sqrt(avg(e * e)) AS rmse,
           CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2
    FROM $usable_valuations JOIN $listings_in_first_zone USING (row_id) GROUP BY ALL
)
SELECT run_name, locationname, n_test, n_train, mape, rmse, r2,
       CASE WHEN mape < 0.05 THEN 'Green' WHEN mape < 0.10 THEN 'Yellow' WHEN mape < 0.15 THEN 'Orange'
            WHEN mape < 0.20 THEN 'Red' WHEN mape < 1 THEN 'Black' END AS mape_band,
       CASE WHEN r2 < -0.2 THEN NULL WHEN r2 < 0.2 THEN 'Black' WHEN r2 < 0.4 THEN 'Red' WHEN r2 < 0.6 THEN 'Orange'
            WHEN r2 < 0.8 THEN 'Yellow' WHEN r2 < 1 THEN 'Green' END AS r2_band
FROM scores JOIN $zone_train_support USING (run_name, locationname)
