SELECT row_id, row_number() OVER (ORDER BY distance_km, row_id)::INT AS place, assetid, price, distance_km,
       max(distance_km) OVER () AS furthest_km
FROM (SELECT * FROM $distances_to_study_location WHERE distance_km IS NOT NULL ORDER BY distance_km, row_id LIMIT 1042)
