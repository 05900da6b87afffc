WITH lists AS (
    SELECT *, unnest(['worst_mape', 'fewest_train']) AS list_name, unnest([-mape, n_train]) AS standing,
           unnest([5, 10]) AS k
    FROM $zone_error_report
)
SELECT run_name, list_name, row_number() OVER (PARTITION BY run_name, list_name ORDER BY standing, locationname)::INT
       AS place,
       locationname, n_test, n_train, mape
FROM lists QUALIFY place <= k
