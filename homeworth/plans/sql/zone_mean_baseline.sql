WITH scored AS (
    SELECT *, actual - predicted AS e, 100 * abs(e) / actual AS ape FROM (
        SELECT unnest(['price', 'unitprice']) AS target_name, unnest([price, unitprice]) AS actual,
               unnest([zone_mean_price, zone_mean_unitprice]) AS predicted
        FROM $prepare_test_table
    ) WHERE actual > 0
)
SELECT target_name, count(e) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS me, avg(abs(e)) AS mae, avg(ape) AS mape,
       median(ape) AS median_ape, CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
       100 * avg((ape <= 5)::INT) AS within_5, 100 * avg((ape <= 10)::INT) AS within_10,
       100 * avg((ape <= 25)::INT) AS within_25
FROM (VALUES ('price'), ('unitprice')) AS targets (target_name) LEFT JOIN scored USING (target_name)
GROUP BY target_name
