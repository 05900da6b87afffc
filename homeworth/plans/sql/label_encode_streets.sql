SELECT cod_ndp, via_nombre,
       CASE WHEN via_nombre IS NOT NULL THEN dense_rank() OVER (ORDER BY via_nombre NULLS LAST) - 1 END AS street_label
FROM addresses
