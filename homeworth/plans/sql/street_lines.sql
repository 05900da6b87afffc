-- The road segments whose line is readable, with its points.
SELECT * FROM (
    SELECT from_node, to_node, TRY_CAST(
        translate(regexp_replace(replace(wkt, 'LINESTRING', ''), '([-0-9.]+)\s+([-0-9.]+)', '(\1,\2)', 'g'), '()', '[]')
        AS DOUBLE[][]
    ) AS points
    FROM street_segments
) WHERE len(points) >= 2
