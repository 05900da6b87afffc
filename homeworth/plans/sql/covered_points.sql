-- Each listing or map position with the shapes that cover it, by winding number.
WITH points AS (
    SELECT longitude AS x, latitude AS y FROM listings UNION SELECT lng, lat FROM map_points
), sides AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM points JOIN $boundary_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
), rings AS (
    SELECT layer, shape_id, part, ring, x, y,
           bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
           count_if(y2 > y AND side > 0) <> count_if(y1 > y AND side < 0) AS in_ring
    FROM sides GROUP BY ALL
), parts AS (
    SELECT layer, shape_id, part, x, y, bool_or(on_ring) AS on_border, bool_and(in_ring = (ring = 1)) AS inside
    FROM rings GROUP BY ALL
)
SELECT layer, shape_id, x, y, bool_or(inside AND NOT on_border) AS is_interior
FROM parts WHERE inside OR on_border GROUP BY ALL
