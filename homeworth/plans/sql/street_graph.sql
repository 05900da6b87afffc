WITH streets AS (
    SELECT least(from_node, to_node) AS node_a, greatest(from_node, to_node) AS node_b,
           least(points, list_reverse(points)) AS line, count(*) AS copies
    FROM $street_lines GROUP BY ALL
), projected AS (SELECT * FROM $projected_points),
pieces AS (SELECT *, unnest(line[:-2]) AS p, unnest(line[2:]) AS q FROM streets),
lengths AS (
    SELECT node_a, node_b, line, copies, sum(sqrt((a.easting - b.easting) ** 2 + (a.northing - b.northing) ** 2))
           AS metres
    FROM pieces JOIN projected a ON a.x = p[1] AND a.y = p[2] JOIN projected b ON b.x = q[1] AND b.y = q[2] GROUP BY ALL
)
SELECT node_a, node_b, sum(copies)::BIGINT AS n_segments, count(*) AS n_streets, min(metres) AS length_m,
       sum(metres) AS total_length_m
FROM lengths GROUP BY ALL
