WITH homes AS (SELECT * FROM listings WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND unitprice > 0),
pairs AS (
    SELECT a.row_id, b.row_id AS other, b.unitprice AS other_price,
           sqrt((a.longitude - b.longitude) ** 2 + (a.latitude - b.latitude) ** 2) AS distance
    FROM homes a JOIN homes b ON a.assetid <> b.assetid WHERE a.row_id % 5 = 0 AND b.row_id % 5 <> 0
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, other) AS place FROM pairs QUALIFY place <= 10
)
SELECT row_id, unitprice, count(other)::INT AS n_comparables, arg_min(other, place) AS nearest_row_id,
       max(distance) / 0.011798952599750912 AS furthest_km, avg(other_price) AS predicted
FROM homes LEFT JOIN nearest USING (row_id) WHERE row_id % 5 = 0 GROUP BY ALL
