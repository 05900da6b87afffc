WITH edges AS (
    SELECT *, (x1 - 440000) * (y2 - 4470000) - (x2 - 440000) * (y1 - 4470000) AS twice
    FROM $boundary_edges WHERE layer = 'official_areas'
), rings AS (
    SELECT shape_id, abs(sum(twice)) / if(ring = 1, 2, -2) AS area,
           sum(twice * (x1 + x2 + 440000)) / nullif(3 * sum(twice), 0) AS x,
           sum(twice * (y1 + y2 + 4470000)) / nullif(3 * sum(twice), 0) AS y
    FROM edges GROUP BY shape_id, part, ring
)
SELECT objectid, nombre, sum(area) AS area_m2, sum(area * x) / nullif(sum(area), 0) AS centroid_x,
       sum(area * y) / nullif(sum(area), 0) AS centroid_y
FROM official_areas LEFT JOIN rings ON shape_id = objectid::VARCHAR GROUP BY ALL
