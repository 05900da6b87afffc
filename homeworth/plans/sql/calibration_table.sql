WITH axes AS (
    SELECT *, unnest(['predicted', 'actual']) AS axis, unnest([predicted, actual]) AS x FROM $usable_valuations
), ranged AS (
    SELECT *, min(x) OVER w AS a, max(x) OVER w AS b FROM axes WINDOW w AS (PARTITION BY run_name, axis)
)
SELECT run_name, axis, if(a = b, 0, least(greatest(ceil(6 * (x - a) / (b - a)) - 1, 0), 5))::INT AS bin_no,
       count(*) AS n,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, avg(e) AS mean_error, stddev_samp(e) AS error_std
FROM ranged GROUP BY ALL
