-- Area and centroid of each zone after projecting its vertices.
WITH projected AS (SELECT x, y, easting - 440000 AS u, northing - 4470000 AS v FROM $projected_points),
edges AS (
    SELECT shape_id, part, ring, a.u * b.v - b.u * a.v AS twice, a.u + b.u AS u, a.v + b.v AS v
    FROM $boundary_edges e
    JOIN projected a ON a.x = x1 AND a.y = y1
    JOIN projected b ON b.x = x2 AND b.y = y2
    WHERE layer = 'zones'
), rings AS (
    SELECT shape_id, abs(sum(twice)) / if(ring = 1, 2, -2) AS area,
           sum(twice * u) / nullif(3 * sum(twice), 0) AS u, sum(twice * v) / nullif(3 * sum(twice), 0) AS v
    FROM edges GROUP BY shape_id, part, ring
)
SELECT shape_id AS locationid, sum(area) / 1e6 AS area_km2,
       440000 + sum(area * u) / nullif(sum(area), 0) AS centroid_easting,
       4470000 + sum(area * v) / nullif(sum(area), 0) AS centroid_northing
FROM rings GROUP BY ALL
