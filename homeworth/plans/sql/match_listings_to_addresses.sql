SELECT row_id, assetid, cod_ndp, distance_m, n.via_clase, n.via_nombre, n.numero, district, neighbourhood
FROM $nearest_address n JOIN listings USING (row_id) JOIN $build_address_register USING (cod_ndp)
WHERE distance_m <= 50 AND n.via_clase IS DISTINCT FROM 'AUTOVÍA'
