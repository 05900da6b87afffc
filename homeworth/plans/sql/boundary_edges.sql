-- The straight edges of every readable boundary. Ring 1 of a polygon is its shell.
WITH parts AS (
    SELECT layer, shape_id, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings FROM $boundary_shapes
), rings AS (
    SELECT layer, shape_id, part, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM parts
), edges AS (
    SELECT layer, shape_id, part, ring, unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM rings
)
SELECT layer, shape_id, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM edges
