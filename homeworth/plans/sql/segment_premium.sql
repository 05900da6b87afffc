WITH cases AS (
    SELECT unnest(['isduplex', 'isduplex', 'isstudio', 'isstudio']) AS flag_name,
           unnest(['price', 'unitprice', 'price', 'unitprice']) AS column_name,
           unnest([isduplex, isduplex, isstudio, isstudio]) IS NOT DISTINCT FROM 1 AS flagged,
           unnest([price, unitprice, price, unitprice]) AS x
    FROM listings
)
SELECT flag_name, column_name, count(x) FILTER (flagged) AS n_flagged, avg(x) FILTER (flagged) AS mean_flagged,
       count(x) FILTER (NOT flagged) AS n_other, avg(x) FILTER (NOT flagged) AS mean_other,
       round_even(mean_flagged / nullif(mean_other, 0), 2) AS ratio
FROM cases GROUP BY flag_name, column_name
