WITH register AS (SELECT * FROM $build_address_register WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS NOT MATERIALIZED (
    SELECT row_id, cod_ndp, l.longitude - a.longitude AS dx, l.latitude - a.latitude AS dy,
           sqrt(dx * dx + dy * dy) AS distance
    FROM listings l, register a
), nearest AS (
    SELECT row_id, distance, min(cod_ndp) AS cod_ndp
    FROM pairs JOIN (SELECT row_id, min(distance) AS distance FROM pairs GROUP BY row_id) USING (row_id, distance)
    GROUP BY ALL
)
SELECT row_id, cod_ndp, 1000 * distance / 0.011798952599750912 AS distance_m, via_clase, via_nombre, numero
FROM listings LEFT JOIN nearest USING (row_id) LEFT JOIN register USING (cod_ndp)
