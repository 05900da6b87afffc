SELECT layer, shape_id, polygons IS NOT NULL AS is_readable, len(polygons)::INT AS n_polygons,
       (len(flatten(polygons)) - len(polygons))::INT AS n_holes, len(points)::INT AS n_points,
       list_min([p[1] FOR p IN points]) AS min_lon, list_min([p[2] FOR p IN points]) AS min_lat,
       list_max([p[1] FOR p IN points]) AS max_lon, list_max([p[2] FOR p IN points]) AS max_lat
FROM (SELECT *, flatten(flatten(polygons)) AS points FROM $boundary_shapes)
WHERE layer <> 'official_areas'
