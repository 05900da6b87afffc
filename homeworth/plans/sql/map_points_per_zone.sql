SELECT z.locationid, code, locationname, count(*) AS n_points, area_km2, count(*) / nullif(area_km2, 0) AS per_km2
FROM map_points
JOIN (SELECT * FROM $covered_points WHERE layer = 'zones') c ON c.x = lng AND c.y = lat
JOIN zones z ON z.locationid = c.shape_id
JOIN $zone_surfaces s ON s.locationid = z.locationid
WHERE code IS NOT NULL
GROUP BY z.locationid, code, locationname, area_km2
